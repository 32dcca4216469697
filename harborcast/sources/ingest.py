"""Parsing raw delivery-file lines into declarations, with a quarantine and a per-file report.

Input is one row per physical line: (archive, member, line_no, line). Each
(archive, member) is one file whose line 1 is its header. The job is three
Spark stages:

1. headers: one row per file (separator, cleaned column names); small, and
   joined back by (archive, member) with the join strategy left to AQE,
   which broadcasts it when its measured size allows;
2. fields: every data line split by its file's separator and mapped to the
   declaration columns by header position (built-in array functions, no
   Python);
3. typing: the same projection as the trusted-declarations cleaning, with
   the decimal-comma dialect taken from the file's separator.

``write_ingest`` lands records partitioned by reference year. Every run
writes under its own run id and commits by appending its files to a ledger;
readers trust only committed runs, so a restart skips committed files and a
run that stopped half-way is ignored and redone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.session import broadcast_if_small, materialize
from harborcast.sources import declarations as decl

# Delivered column names, in the order of a complete header.
RAW_COLUMNS = ("FECH", "ADUA", "PAISGEN", "PAISPRO", "PAISCOM", "DEPTODES", "VIATRANS", "PBK", "PNK", "NABAN",
               "VAFODO", "FLETE", "VACID", "SEGUROS", "CODA", "REGIMEN")
# A byte-order mark decoded as Latin-1 text.
BOM_TEXT = "ï»¿"


def clean_header_name(c: Column) -> Column:
    """Header field: blanks, quotes and the decoded BOM removed, leading non-letters dropped, upper case."""
    t = F.replace(F.regexp_replace(F.trim(c), '"', ""), F.lit(BOM_TEXT), F.lit(""))
    return F.upper(F.regexp_replace(F.trim(t), r"^[^A-Za-z]+", ""))


def _split(line: Column, sep: Column) -> Column:
    return F.when(sep == ";", F.split(line, ";", -1)).otherwise(F.split(line, ",", -1))


def file_headers(lines: DataFrame) -> DataFrame:
    """(archive, member, separator, header_names, n_columns, month_no): a stored row per file."""
    head = lines.filter(F.col("line_no") == 1)
    semis = F.length("line") - F.length(F.regexp_replace("line", ";", ""))
    commas = F.length("line") - F.length(F.regexp_replace("line", ",", ""))
    sep = F.when(semis > commas, F.lit(";")).otherwise(F.lit(","))
    with_sep = head.select("archive", "member", sep.alias("separator"), "line")
    names = F.transform(_split(F.col("line"), F.col("separator")), clean_header_name)
    return materialize(with_sep.select("archive", "member", "separator", names.alias("header_names"),
                                       F.size(names).cast("bigint").alias("n_columns"),
                                       C.member_month("member").alias("month_no")))


def skipped_files(headers: DataFrame) -> DataFrame:
    """(archive, member) of '_b' packages whose original package delivered a file of the same month."""
    files = headers.select("archive", "month_no").distinct()
    dropped = decl.redelivered_files(files)
    return materialize(headers.join(dropped, ["archive", "month_no"], "left_semi").select("archive", "member"))


def parsed_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every data line with its file's header: fields, status ('empty', 'malformed', 'record') and raw columns."""
    headers = headers if headers is not None else file_headers(lines)
    data = lines.filter(F.col("line_no") > 1)
    j = data.join(broadcast_if_small(headers), ["archive", "member"], "inner")
    fields = _split(F.col("line"), F.col("separator"))
    status = (F.when(F.trim("line") == "", "empty")
              .when(F.size(fields) != F.col("n_columns"), "malformed").otherwise("record"))
    raw = [F.when(F.array_position("header_names", name) > 0,
                  F.try_element_at(fields, F.array_position("header_names", name).cast("int"))).alias(name.lower())
           for name in RAW_COLUMNS]
    return j.select("archive", "member", F.col("line_no").cast("bigint").alias("line_no"), "line", "separator",
                    status.alias("status"), *raw)


def declaration_records(lines: DataFrame, known_headers: DataFrame | None = None
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, quarantine, parsed): typed records of kept files, malformed lines, all parsed lines.

    ``known_headers`` are the headers of every delivered file, when ``lines``
    holds only some of them: a re-delivery is recognised even when its
    original package was ingested by an earlier run.
    """
    headers = file_headers(lines)
    parsed = parsed_lines(lines, headers)
    skip = skipped_files(known_headers if known_headers is not None else headers)
    kept = parsed.join(broadcast_if_small(skip), ["archive", "member"], "left_anti")
    records = kept.filter(F.col("status") == "record").select(
        *decl.trusted_projection(F.col("separator") == ";"))
    quarantine = kept.filter(F.col("status") == "malformed").select(
        "archive", "member", "line_no", F.col("line").alias("text"))
    return records, quarantine, parsed


def ingest_declarations(lines: DataFrame) -> DataFrame:
    return declaration_records(lines)[0]


def ingest_report(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Per file: separator, decimal style, counts, missing columns, discarded lines, rows without month or CIF."""
    headers = file_headers(lines)
    parsed = parsed_lines(lines, headers)
    typed = parsed.select("archive", "member", "status", C.month_from_yymm("fech").alias("_month"),
                          C.parse_number("vacid", F.col("separator") == ";").alias("_cif"))
    is_rec = F.col("status") == "record"
    counts = typed.groupBy("archive", "member").agg(
        F.count_if(is_rec).alias("n_records"),
        F.count_if(F.col("status") == "malformed").alias("discarded_lines"),
        F.count_if(is_rec & F.col("_month").isNull()).alias("rows_without_month"),
        F.count_if(is_rec & F.col("_cif").isNull()).alias("rows_without_cif"))
    skipped = skipped_files(known_headers if known_headers is not None else headers).withColumn(
        "skipped", F.lit(True))
    missing = F.filter(F.array(*[F.lit(c) for c in RAW_COLUMNS]),
                       lambda c: ~F.array_contains(F.col("header_names"), c))
    out = (headers.join(counts, ["archive", "member"], "left").join(skipped, ["archive", "member"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("archive", "member", "separator",
                      F.when(F.col("separator") == ";", "comma").otherwise("point").alias("decimal"),
                      "n_columns", missing.alias("missing_columns"),
                      F.coalesce("n_records", zero).alias("n_records"),
                      F.coalesce("discarded_lines", zero).alias("discarded_lines"),
                      F.coalesce("rows_without_month", zero).alias("rows_without_month"),
                      F.coalesce("rows_without_cif", zero).alias("rows_without_cif"),
                      F.coalesce("skipped", F.lit(False)).alias("skipped"))


def _committed(spark, out: str) -> DataFrame | None:
    from harborcast.session import exists

    ledger = f"{out.rstrip('/')}/ledger"
    return spark.read.parquet(ledger) if exists(spark, ledger) else None


def write_ingest(lines: DataFrame, out: str) -> str:
    """Land records (partitioned by reference year), the quarantine and the report; return the run id.

    Files already in the ledger are skipped, so a rerun after a stop neither
    loses nor duplicates files: a half-written run never reached the ledger
    and its rows are ignored by ``read_ingested``.
    """
    spark = lines.sparkSession
    out = out.rstrip("/")
    done = _committed(spark, out)
    todo = lines if done is None else lines.join(done.select("archive", "member").distinct(),
                                                 ["archive", "member"], "left_anti")
    run = uuid.uuid4().hex
    known = file_headers(lines)
    records, quarantine, _ = declaration_records(todo, known)
    (records.withColumn("year", F.year("month")).withColumn("run_id", F.lit(run))
     .write.mode("append").partitionBy("year", "run_id").parquet(f"{out}/records"))
    quarantine.withColumn("run_id", F.lit(run)).write.mode("append").parquet(f"{out}/quarantine")
    ingest_report(todo, known).withColumn("run_id", F.lit(run)).write.mode("append").parquet(f"{out}/report")
    files = todo.select("archive", "member").distinct().withColumn("run_id", F.lit(run))
    files.write.mode("append").parquet(f"{out}/ledger")
    return run


def read_ingested(spark, out: str, table: str = "records") -> DataFrame:
    """Rows of committed runs only."""
    out = out.rstrip("/")
    done = _committed(spark, out)
    df = spark.read.parquet(f"{out}/{table}")
    if done is None:
        return df.filter(F.lit(False)).drop("run_id")
    runs = done.select("run_id").distinct()
    return df.join(runs, "run_id", "left_semi").drop("run_id")
