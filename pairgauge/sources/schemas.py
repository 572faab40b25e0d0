"""Schemas for all input tables and submitted documents."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table's name, required columns and optional columns, which are null when missing."""

    name: str
    schema: StructType
    optional: StructType = field(default_factory=StructType)

    @property
    def all_columns(self) -> StructType:
        return StructType([*self.schema, *self.optional])


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def required_struct(**fields: DataType) -> StructType:
    """Build a struct of non-nullable fields, in the order given."""
    return StructType(
        [StructField(name, dtype, False) for name, dtype in fields.items()]
    )


DEED_PAIRS = Table(
    "deed_pairs",
    nullable_struct(
        pair_id=LONG,
        source_deed_id=LONG,
        target_deed_id=LONG,
        county_code=STRING,
        apn_lev_ratio_score=DOUBLE,
        addr_lev_ratio_score=DOUBLE,
        buyer_lev_ratio_score=DOUBLE,
        seller_lev_ratio_score=DOUBLE,
        date_interval_match=INT,
        date_exact_match=INT,
        scored_at=TIMESTAMP,
    ),
)

PAIR_VALUES = Table(
    "pair_values", nullable_struct(pair_id=LONG, characteristic=STRING, value=DOUBLE)
)

DEEDS = Table(
    "deeds",
    nullable_struct(
        deed_id=LONG,
        entity_id=STRING,
        provider=STRING,
        county_code=STRING,
        apn=STRING,
        address=STRING,
        buyer_name=STRING,
        seller_name=STRING,
        sale_date=DATE,
        loaded_at=TIMESTAMP,
    ),
)

BLOCK_KEY = ("group_id", "entity_id", "group_type")

BLOCK_MEMBERS = Table(
    "block_members",
    nullable_struct(
        group_id=STRING,
        entity_id=STRING,
        group_type=STRING,
        identity_key=STRING,
        data_json=STRING,
        created_at=TIMESTAMP,
        modified_at=TIMESTAMP,
        num_records=INT,
        num_parcels=INT,
        num_merged_parcels=INT,
    ),
)

BLOCK_UPDATES = Table(
    "block_updates",
    nullable_struct(
        update_id=LONG,
        batch_dt=TIMESTAMP,
        group_id=STRING,
        entity_id=STRING,
        group_type=STRING,
        identity_key=STRING,
        data_json=STRING,
        num_records=INT,
        num_parcels=INT,
        num_merged_parcels=INT,
    ),
)

# Schema of a maintained block table. Each row includes the ID of the update that last set it.
BLOCK_VERSION = StructType(
    [
        *BLOCK_MEMBERS.schema[: len(BLOCK_KEY)],
        *nullable_struct(update_id=LONG),
        *BLOCK_MEMBERS.schema[len(BLOCK_KEY) :],
    ]
)

PAIR_PREDICTIONS = Table(
    "pair_predictions",
    nullable_struct(
        prediction_id=LONG,
        model_name=STRING,
        pair_id=LONG,
        label=DOUBLE,
        prediction=DOUBLE,
        probability=DOUBLE,
        predicted_at=TIMESTAMP,
    ),
)

PROVIDER_INFO = nullable_struct(name=STRING, population=LONG, eligible_population=LONG)

CHARACTERISTIC_INFO = nullable_struct(
    name=STRING,
    hit_score=DOUBLE,
    methodology=STRING,
    sample=LONG,
    hits=LONG,
    min=DOUBLE,
    max=DOUBLE,
    avg=DOUBLE,
    mean=DOUBLE,
    stddev=DOUBLE,
)

PERFORMANCE = nullable_struct(
    accuracy=DOUBLE,
    precision=DOUBLE,
    recall=DOUBLE,
    f1=DOUBLE,
    false_positive_rate=DOUBLE,
    label_performance=STRING,
    confusion_matrix=STRING,
    model_location=STRING,
)

METRIC_DOCS = Table(
    "metric_docs",
    nullable_struct(
        run_id=LONG,
        doc_index=STRING,
        linkage_name=STRING,
        linkage_version=STRING,
        methodology=STRING,
        time_stamp=STRING,
        time_zone=STRING,
        date_time_millis=LONG,
        source_info=PROVIDER_INFO,
        target_info=PROVIDER_INFO,
        label_info=CHARACTERISTIC_INFO,
        characteristic_list=ArrayType(CHARACTERISTIC_INFO),
        performance=PERFORMANCE,
    ),
    # True for documents whose label and prediction are known not to be swapped.
    optional=nullable_struct(roles_checked=BOOLEAN),
)

RUN_LOGS = Table(
    "run_logs",
    nullable_struct(
        run_id=LONG,
        time_stamp=STRING,
        time_zone=STRING,
        date_time_millis=LONG,
        message=STRING,
        metric=nullable_struct(
            name=STRING, version=STRING, methodology=STRING, date_time_millis=LONG
        ),
    ),
)

# Schema that jobs write to the run log: a log line, its sequence number and the reported metric.
LOG_ENTRY = StructType(
    [
        *RUN_LOGS.schema,
        *nullable_struct(seq=INT, measure=STRING, label=DOUBLE, value=DOUBLE),
    ]
)

METRIC_SUBMISSIONS = Table(
    "metric_submissions",
    nullable_struct(submission_id=LONG, sent_at=TIMESTAMP, body_json=STRING),
)

SUBMISSION_BODY = nullable_struct(
    name=STRING,
    source=nullable_struct(name=STRING, population=INT, eligible_population=INT),
    target=nullable_struct(name=STRING, population=INT, eligible_population=INT),
    characteristics=required_struct(
        name=STRING, hits=INT, score=DOUBLE, methodology=STRING
    ),
)

VALID_SUBMISSIONS = Table(
    "valid_submissions",
    nullable_struct(submission_id=LONG, sent_at=TIMESTAMP, document=SUBMISSION_BODY),
)

QUARANTINED_SUBMISSIONS = Table(
    "quarantined_submissions",
    nullable_struct(
        submission_id=LONG,
        sent_at=TIMESTAMP,
        body_json=STRING,
        violations=ArrayType(nullable_struct(field=STRING, problem=STRING)),
    ),
)

SAVED_FORESTS = Table(
    "saved_forests",
    nullable_struct(
        forest_name=STRING,
        tree_no=INT,
        node_no=INT,
        feature=STRING,
        threshold=DOUBLE,
        node_class=DOUBLE,
    ),
)

LINKAGE_SPECS = Table(
    "linkage_specs",
    nullable_struct(
        spec_name=STRING,
        ordinal=INT,
        characteristic=STRING,
        hit_score=DOUBLE,
        fill_value=DOUBLE,
    ),
)

COUNTIES = Table(
    "counties",
    nullable_struct(county_code=STRING, state_code=STRING, county_name=STRING),
)
