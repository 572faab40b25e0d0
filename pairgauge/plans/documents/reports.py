"""Jobs that compute linkage metrics and append them to the store as one metric document.

Each job returns metrics read back from the document it wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.operators.documents import (
    to_documents,
    build_characteristics_section,
    combine_parts,
    build_declared_info,
    build_populations_part,
    explode_characteristics,
)
from pairgauge.operators.evaluation import (
    count_confusion_cells,
    evaluate,
    build_performance_struct,
)
from pairgauge.operators.profile import profile
from pairgauge.run import UTC, Run
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import DEED_PAIRS, DEEDS, PAIR_PREDICTIONS
from pairgauge.sources.store import PROFILES_INDEX, REGISTRATIONS_INDEX, Store
from pairgauge.sources.tables import JSON_SINK, Sink
from pairgauge.spec import DEED_LINKAGE, DEED_SCORES, LinkageSpec


def _write_document(
    store: Store, run: Run, index: str, content: DataFrame
) -> DataFrame:
    store.documents.append(run, to_documents(content, run), index)
    return store.documents.of_run(run, index)


def score_profile_job(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    spec: LinkageSpec = DEED_SCORES,
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Write a profile of the four similarity scores over all pairs to ``linkage_metrics``."""
    profiles = profile(read_table(spark, data, DEED_PAIRS), spec.characteristics)
    content = build_characteristics_section(profiles, spec.characteristics)
    run = Run(spec, time_zone=time_zone)
    document = _write_document(
        Store(spark, store_dir, sink), run, PROFILES_INDEX, content
    )
    stat_cols = ["hit_score", "sample", "min", "max", "avg", "mean", "stddev", "hits"]
    characteristics = document.select(inline("characteristic_list"))
    return characteristics.select(col("name").alias("characteristic"), *stat_cols)


def linkage_registration_job(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    spec: LinkageSpec = DEED_LINKAGE,
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Register the linkage in the ``metric_test`` index, with both providers' population counts.

    A deed is eligible if it has a parcel number, which is needed to label its pairs.
    """
    run = Run(spec, time_zone=time_zone)
    populations = build_populations_part(read_table(spark, data, DEEDS), spec)
    content = populations.withColumn(
        "characteristic_list", array(build_declared_info(spec.label))
    )
    document = _write_document(
        Store(spark, store_dir, sink), run, REGISTRATIONS_INDEX, content
    )

    side_structs = [
        build_struct(side=side, info=col(f"{side}_info"))
        for side in ("source", "target")
    ]
    label_info = col("characteristic_list")[0]
    return document.select("*", explode_structs(side_structs)).select(
        "side",
        "info.population",
        "info.eligible_population",
        col("linkage_version").alias("version"),
        *alias_columns(
            characteristic=label_info["name"], hit_score=label_info["hit_score"]
        ),
        "time_stamp",
        "time_zone",
        "date_time_millis",
    )


def full_metric_document(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    spec: LinkageSpec = DEED_LINKAGE,
    model_name: str = "forest_live",
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Write a full report with population counts, all six profiles and live model performance.

    The result has one row per characteristic, each including the report's summary metrics.
    """
    run = Run(spec, time_zone=time_zone)
    profiles = profile(read_table(spark, data, DEED_PAIRS), spec.characteristics)
    predictions = read_table(spark, data, PAIR_PREDICTIONS).filter(
        col("model_name") == model_name
    )
    evaluation = evaluate(
        count_confusion_cells(predictions, ["model_name"]), ["model_name"]
    )
    content = combine_parts(
        build_populations_part(read_table(spark, data, DEEDS), spec),
        build_characteristics_section(profiles, spec.characteristics, spec.label),
        evaluation.select(build_performance_struct()),
    )
    document = _write_document(
        Store(spark, store_dir, sink), run, PROFILES_INDEX, content
    )

    name_col = col("info.name")
    return explode_characteristics(document).select(
        "position",
        *alias_columns(
            characteristic=name_col, is_label=name_col == col("label_info.name")
        ),
        "info.sample",
        "info.avg",
        "info.hits",
        *alias_columns(
            source_population=col("source_info.population"),
            target_population=col("target_info.population"),
            accuracy=col("performance.accuracy"),
            weighted_f1=col("performance.f1"),
        ),
    )
