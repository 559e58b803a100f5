"""Per-file CSV to Parquet conversion with types inferred from each file alone.

Type inference is a distributed aggregation over the decoded text: per file
and column, whether every non-blank value parses as an integer, a double or a
timestamp. Each file then gets its own schema and its own Parquet output, as
a one-file-at-a-time converter would produce, without ever reading a file
into one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate types, narrowest first; a column takes the first that fits all values.
INFERRED_TYPES = ["bigint", "double", "timestamp_ntz"]
# Name of the output that sources without records share.
NO_RECORDS = "none"


def infer_column_types(records: DataFrame) -> DataFrame:
    """Per (source, column): the narrowest type every non-blank value parses as.

    Columns with no value at all, or with text, stay strings.
    """
    cells = records.select("source", F.explode("fields").alias("column", "value")).where(
        F.col("value") != ""
    )
    # A cast to double also takes Java's suffixes, which would turn a label such as 12F into a number.
    suffixed = F.col("value").rlike(r"[dDfF]\s*$")
    fits = [F.count_if(F.col("value").try_cast(t).isNull() | suffixed).alias(f"bad_{i}") for i, t in enumerate(INFERRED_TYPES)]
    per_column = cells.groupBy("source", "column").agg(F.count(F.lit(1)).alias("n"), *fits)
    chosen = F.lit("string")
    for i, t in reversed(list(enumerate(INFERRED_TYPES))):
        chosen = F.when(F.col(f"bad_{i}") == 0, F.lit(t)).otherwise(chosen)
    return per_column.select("source", "column", chosen.alias("type"))


def with_sources(decoded: DataFrame) -> DataFrame:
    """Decoded rows with ``source``, a digest of the file and archive member that they come from."""
    return decoded.withColumn("source", F.substring(F.sha1(F.concat("path", F.lit("\0"), F.coalesce("member", F.lit("")))), 1, 10))


def typed_sources(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Per CSV source: its columns with their types, its rows, and the folder and name of its Parquet output.

    Sources with equal columns share a folder. Those without records also share a
    name. Other names end in the source's digest, so that two landed copies of the
    same export (a resend, say) keep apart.
    """
    types = infer_column_types(records).groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("column", "type"))).alias("types"))
    found = sources.withColumn("rows", F.col("record") - F.col("malformed")).join(types, "source", "left")
    columns = F.transform(
        F.array_distinct(F.coalesce("names", F.array().cast("array<string>"))),
        lambda n: F.struct(n.alias("name"), F.coalesce(F.col("types")[n], F.lit("string")).alias("type")),
    )
    ddl = F.array_join(F.transform("columns", lambda c: F.concat(F.lit("`"), c["name"], F.lit("` "), c["type"])), ", ")
    base = F.substring_index(F.coalesce("member", "path"), "/", -1)
    stem = F.regexp_replace(F.regexp_replace(base, r"(?i)\.csv$", ""), r"[^\p{L}\p{N}_-]", "_")
    return (
        found.withColumn("columns", columns)
        .withColumn("inferred_schema", ddl)
        .select(
            "path",
            "member",
            "source",
            "columns",
            "inferred_schema",
            "rows",
            F.concat(F.lit("schema-"), F.substring(F.sha1("inferred_schema"), 1, 10)).alias("folder"),
            F.when(F.col("rows") > 0, F.concat_ws("-", stem, "source")).otherwise(NO_RECORDS).alias("name"),
        )
    )


def convert_csv_files(decoded: DataFrame, out_root: str) -> DataFrame:
    """Write each CSV source's records as Parquet typed by its own inferred schema.

    ``decoded`` has the rows of :func:`pedalflow.sources.archives.decode_landed_files`
    and their ``source``, best as a table partitioned by it; ``out_root`` is a
    new folder. Returns one row per converted file: its path, the Parquet folder,
    the rows written (its well-formed records) and the inferred schema as DDL.

    Inference is one aggregation over all records, and its result is a table.
    Files whose inferred schemas agree are then written together by one job,
    partitioned by file, which reads only the partitions of those files. So jobs,
    and what the driver holds, grow with the variety of schemas and not with the
    number of files. Within a file, rows keep their record order; a large file is
    range-split on its record number across tasks.
    """
    records = decoded.where(F.col("status") == "record").select("source", "record", F.map_from_arrays("names", "field_values").alias("fields"))
    typed_sources(records, decoded.where(F.col("status") == "header")).write.parquet(f"{out_root}/sources")
    files = decoded.sparkSession.read.parquet(f"{out_root}/sources")
    filled = F.col("rows") > 0
    for schema in files.groupBy("folder", "columns").agg(F.bool_or(filled).alias("some"), F.bool_or(~filled).alias("none")).collect():
        columns = [F.col("fields")[c.name].try_cast(c.type).alias(c.name) for c in schema["columns"]]
        folder = f"{out_root}/{schema['folder']}"
        if schema["some"]:
            of_schema = files.where(filled & (F.col("folder") == schema["folder"])).select("source", F.col("name").alias("_file"))
            (
                records.join(of_schema, "source")
                .select(*columns, "_file", F.col("record").alias("_record"))
                .repartitionByRange("_file", "_record")
                .sortWithinPartitions("_file", "_record")
                .drop("_record")
                .write.partitionBy("_file")
                .parquet(folder)
            )
        if schema["none"]:
            # Parquet needs a column, which a file without a header lacks.
            empty = records.limit(0).select(*(columns or [F.lit("").alias("_empty")]))
            empty.write.parquet(f"{folder}/_file={NO_RECORDS}")
    target = F.concat(F.lit(f"{out_root}/"), "folder", F.lit("/_file="), "name")
    return files.select("path", "member", target.alias("parquet_path"), "rows", "inferred_schema")
