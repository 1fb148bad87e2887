"""Reading raw inputs with declared schemas, stored positions, and writing tables.

Stored position: the 0-based place of a row in its input, files taken in name
order and rows in file order. It is computed without a global sort: Parquet
exposes each row's index in its file, so a row's position is its file's
offset (a running total over per-file counts, one row per file) plus that
index. Formats without a row index use the split start and the row's place
in its split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.sources.schemas import (
    PRODUCT_SCHEMA,
    RAW_PRODUCT_SCHEMA,
    RAW_REVIEW_SCHEMA,
    REVIEW_SCHEMA,
)

# The per-file offset table has one row per input file; above this many files
# it is joined by shuffle instead of broadcast.
MAX_BROADCAST_FILES = 200_000


def read_raw(spark: SparkSession, path: str | list[str], schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read Parquet or JSON Lines input, a path or a list of files, with a declared schema (never inferred)."""
    fmt = fmt or _guess_format(path)
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(*([path] if isinstance(path, str) else path))
    if fmt == "json":
        return reader.json(path, mode="PERMISSIVE")
    raise ValueError(f"unsupported input format {fmt!r}")


def with_stored_position(df: DataFrame, fmt: str = "parquet", name: str = "seq") -> DataFrame:
    """Add ``name``: the 0-based stored position of each row."""
    if fmt == "parquet":
        located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                            F.lit(0).cast("long").alias("_split"),
                            F.col("_metadata.row_index").alias("_local"))
    else:
        located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.file_block_start").alias("_split"),
                            F.monotonically_increasing_id().alias("_local"))
    splits = located.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    # One row per input file or split: a running total over a table this small is cheap.
    order = Window.orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_split", "_first",
                            F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    n_files = offsets.count()
    if n_files <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    out = located.join(offsets, ["_file", "_split"])
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("long"))
    return out.drop("_file", "_split", "_local", "_first", "_offset")


def read_reviews(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Typed review rows: user_id, product_id, rating, text, event_time, seq.

    A NaN rating becomes null; ids and text are carried unchanged.
    """
    fmt = fmt or _guess_format(path)
    raw = with_stored_position(read_raw(spark, path, RAW_REVIEW_SCHEMA, fmt), fmt)
    return raw.select(
        "user_id",
        F.col("parent_asin").alias("product_id"),
        F.when(F.isnan("rating"), None).otherwise(F.col("rating")).alias("rating"),
        "text",
        F.col("timestamp").alias("event_time"),
        "seq",
    )


def read_products(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Typed catalogue rows: the six columns the analytics read, plus seq."""
    fmt = fmt or _guess_format(path)
    raw = with_stored_position(read_raw(spark, path, RAW_PRODUCT_SCHEMA, fmt), fmt)
    return raw.select(
        F.col("parent_asin").alias("product_id"),
        "main_category",
        F.when(F.isnan("average_rating"), None).otherwise(F.col("average_rating")).alias("average_rating"),
        "rating_number",
        "price",
        "categories",
        "seq",
    )


def store_table(df: DataFrame, path: str, rows_per_file: int = 100_000) -> DataFrame:
    """Write ``df`` as Parquet (replacing what is there) and read it back.

    The write goes through Spark's commit protocol, so a failed run leaves no
    partial table behind and a rerun gives the same table.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_reviews(spark: SparkSession, path: str, out_path: str, rows_per_file: int = 100_000) -> DataFrame:
    """Read raw reviews and store the typed review table every later job reads."""
    return store_table(read_reviews(spark, path), out_path, rows_per_file).select(
        *[f.name for f in REVIEW_SCHEMA.fields])


def ingest_products(spark: SparkSession, path: str, out_path: str, rows_per_file: int = 100_000) -> DataFrame:
    """Read the raw catalogue and store its typed columns."""
    return store_table(read_products(spark, path), out_path, rows_per_file).select(
        *[f.name for f in PRODUCT_SCHEMA.fields])


def stage_parquet(spark: SparkSession, path: str, out_path: str, rows_per_file: int = 100_000,
                  fmt: str | None = None) -> DataFrame:
    """Convert raw review input into Parquet parts of at most ``rows_per_file`` rows.

    All ten raw columns are kept unchanged; the parts are read back as one table.
    """
    raw = read_raw(spark, path, RAW_REVIEW_SCHEMA, fmt)
    raw.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(out_path)
    return spark.read.schema(RAW_REVIEW_SCHEMA).parquet(out_path)


def tagged_name(base: str, tag: str | None = None, ext: str = "csv") -> str:
    """``base__tag.ext`` (or ``base.ext`` without a tag)."""
    return f"{base}__{tag}.{ext}" if tag else f"{base}.{ext}"


CSV_OPTIONS = {"escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _marked(text):
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def write_table(df: DataFrame, folder: str, base: str, tag: str | None = None) -> str:
    """Write a headed CSV under ``folder/base__tag.csv``, replacing an earlier one.

    Lists are written as JSON text. Quotes are escaped by doubling, and values
    with commas, quotes or newlines are quoted. Null is written as ``\\N``, and a
    text that begins with a backslash gets one more, so null, empty and blank
    texts stay apart in a round trip.
    """
    path = _join(folder, tagged_name(base, tag))
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
            else _marked(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields]
    (df.select(*cols).write.mode("overwrite")
       .option("header", True).options(**CSV_OPTIONS)
       .csv(path))
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV written by :func:`write_table` with a declared schema.

    A missing file is an error. A stray unnamed index column (as written by
    tools that save a row index) is dropped. Columns are matched by name.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    raw = spark.read.option("header", True).option("multiLine", True).options(**CSV_OPTIONS).csv(path)
    stray = [c for c in raw.columns if c in ("", "_c0", "Unnamed: 0")]
    raw = raw.drop(*stray)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        else:
            c = F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c) if isinstance(f.dataType, T.StringType) else c
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def _guess_format(path: str) -> str:
    lowered = path.rstrip("/").lower()
    if lowered.endswith((".json", ".jsonl", ".json.gz", ".jsonl.gz")):
        return "json"
    return "parquet"


def _join(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


GRAPH_TABLES = ("vertices", "edges", "user_projection", "product_projection")


def save_graph(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Store graph tables (vertices, edges and, if given, both projections) under ``folder``.

    Each table is written as Parquet under ``folder/<name>``, replacing an
    earlier version, and returned read back.
    """
    unknown = set(tables) - set(GRAPH_TABLES)
    if unknown:
        raise ValueError(f"unknown graph tables {sorted(unknown)}; use {GRAPH_TABLES}")
    return {name: store_table(df, _join(folder, name)) for name, df in tables.items()}


def load_graph(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the graph tables stored by :func:`save_graph`; vertices and edges must exist."""
    out = {}
    for name in GRAPH_TABLES:
        path = _join(folder, name)
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(jvm_path):
            out[name] = spark.read.parquet(path)
        elif name in ("vertices", "edges"):
            raise FileNotFoundError(path)
    return out
