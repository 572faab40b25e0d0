"""Schemas of the corpus tables."""

from pyspark.sql.types import ArrayType, FloatType

from pairgauge.sources.schemas import INT, LONG, STRING, Table, nullable_struct

DOCUMENTS = Table(
    "documents",
    nullable_struct(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG),
)
LABELS = Table("labels", nullable_struct(doc_id=LONG, quality=INT, toxic=INT))
EMBEDDINGS = Table(
    "embeddings", nullable_struct(vec_id=LONG, embedding=ArrayType(FloatType()))
)
