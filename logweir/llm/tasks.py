"""Arrow UDF wrappers and bounded sampling helpers for the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm.texts import CHUNK_BYTES, CHUNK_ROWS, TextBatch
from logweir.session import configure

# Rows are whole documents, so batches must be smaller than usual. User settings take precedence.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# One array, list or Arrow array for each column of a schema.
Columns = Sequence[Sequence]


def prepare(spark: SparkSession) -> SparkSession:
    """Configure a session for long texts."""
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


def normalize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to each batch of ``input_col``.

    ``func`` yields its output in chunks. Only ``input_col`` is serialized to Python; the other
    columns stay in the JVM.
    """
    prepare(df.sparkSession)
    schema = ddl_to_arrow_schema(output_ddl)

    def process_batch(values: pa.Array) -> pa.Array:
        chunks = [
            to_record_batch(columns, schema).to_struct_array()
            for columns in func(values)
        ]
        # Arrow's allocator would otherwise retain unused memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    # Catalyst would duplicate a deterministic UDF in every downstream filter on its result.
    udf = arrow_udf(process_batch, StructType.fromDDL(output_ddl)).asNondeterministic()
    temp_col = unique_column_name("result")
    result_df = df.withColumn(temp_col, udf(input_col))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def annotate_documents(
    documents: DataFrame,
    func: Callable[[TextBatch], Columns],
    output_ddl: str,
    portion_bytes: int = CHUNK_BYTES,
    portion_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to each chunk of texts."""

    def annotate_batch(strings: pa.Array) -> Iterable[Columns]:
        return map(func, TextBatch(strings).portions(portion_bytes, portion_rows))

    return with_computed_columns(
        documents, normalize_text(), annotate_batch, output_ddl
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Map each partition's record batches to any number of rows with schema ``output_ddl``."""
    prepare(df.sparkSession)
    schema = ddl_to_arrow_schema(output_ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(x, schema) for x in func(batches)), output_ddl
    )


def map_text_partitions(
    documents: DataFrame,
    func: Callable[[Iterator[TextBatch]], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Like ``map_partitions``, but pass only the text column to ``func``, in chunks."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            chunk for batch in batches for chunk in TextBatch(batch["text"]).portions()
        )

    return map_partitions(
        documents.select(normalize_text().alias("text")), process_partition, output_ddl
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    output_ddl: str,
) -> DataFrame:
    """Map each group to rows with schema ``output_ddl``. The caller must bound the group size."""
    prepare(df.sparkSession)
    schema = ddl_to_arrow_schema(output_ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([to_record_batch(func(group), schema)]),
        output_ddl,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    output_ddl: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``."""
    prepare(left.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    left = left.toDF(*left.columns)
    right = right.toDF(*right.columns)
    schema = ddl_to_arrow_schema(output_ddl)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.Table.from_batches(
            [to_record_batch(func(lhs, rhs), schema)]
        ),
        output_ddl,
    )


def hash_fraction(*columns: str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sample_approx(df: DataFrame, sample_size: int, key: str) -> DataFrame:
    """Sample about ``sample_size`` rows from all of ``df`` by hashing ``key``, with no shuffle."""
    return df.where(hash_fraction(key) < sample_size / max(df.count(), 1))


def sample_per_label(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per non-null ``label`` by hashing ``doc_id``.

    Each label is downsampled during the scan, which keeps the shuffle small even for common labels.
    """
    df = df.dropna(subset="label")
    fraction = lit(0.0)
    for label, count in df.groupBy("label").count().collect():
        fraction = when(col("label") == label, 1.1 * sample_size / count).otherwise(
            fraction
        )
    window = Window.partitionBy("label").orderBy(hash_fraction("doc_id"), *df.columns)
    row_number = F.row_number().over(window)
    sampled_df = df.where(hash_fraction("doc_id") < fraction).distinct()
    return (
        sampled_df.withColumn("place", row_number)
        .where(col("place") <= sample_size)
        .drop("place")
    )
