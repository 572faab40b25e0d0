"""Run a corpus through a pipeline of stages, checkpointing each stage's output to a table."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from pairgauge.llm.common.rows import STEP_SPARK_CONF
from pairgauge.session import default_settings
from pairgauge.sources.reader import SourceLike
from pairgauge.sources.scratch import scratch_scope
from pairgauge.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, SourceLike], DataFrame]


def content_digest(*tables: DataFrame) -> str:
    """Hash the contents of the tables, independent of row order. Scans each table once."""
    checksums = []
    for table in tables:
        hash_inputs = [
            expr for name in table.columns for expr in (isnull(name), col(name))
        ]
        checksums.append(
            table.agg(F.sum(xxhash64(*hash_inputs).cast("decimal(38, 0)"))).first()[0]
        )
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]


def run_stages(
    docs: DataFrame,
    source: SourceLike,
    stages: Sequence[tuple[str, Stage]],
    checkpoint_dir: str,
) -> DataFrame:
    """Run the named stages in order, passing each output to the next via ``checkpoint_dir``.

    Stages with a complete checkpoint are skipped, so an interrupted run loses only the stage in
    progress. A stage's scratch tables are removed as soon as it ends.
    """
    spark = docs.sparkSession
    for stage_number, (name, stage) in enumerate(stages, 1):
        table = SnapshotTable(spark, f"{checkpoint_dir}/{stage_number}-{name}")
        if table.live_folders():
            logger.info("Stage %s is complete at %s", name, table.path)
        else:
            logger.info("Writing stage %s to %s", name, table.path)
            with scratch_scope(spark), default_settings(spark, STEP_SPARK_CONF):
                table.replace(stage(spark, docs, source))
        docs = table.read()
    return docs
