"""Data-quality audits over record-level tables.

Each audit is one or two aggregations with conditional counts, so it scans
the data once and shuffles only per-group partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import keyed_join
from harborcast.operators.order_stats import exact_percentiles
from harborcast.session import broadcast_if_small, materialize

# Code values that mean "unknown" once trimmed (case matters).
UNKNOWN_MARKERS = ("", "0", "00", "000", "999", "ZZ", "NA")
# Most digests of repeated rows that are broadcast.
MOST_SHARED = 1_000_000


def _stack(rows: list[Column]) -> Column:
    return F.explode(F.array(*rows))


def stage_funnel(stages: Sequence[tuple[str, DataFrame | int]]) -> DataFrame:
    """Rows per stage with loss and loss % (4 dp) against the previous stage; null for the first.

    A stage is given by its rows or, where they were counted on the way, by their number.
    """
    counts = [(i, name, rows if isinstance(rows, int) else rows.count()) for i, (name, rows) in enumerate(stages, start=1)]
    table = SparkSession.active().createDataFrame(counts, "stage_order int, stage string, rows long").coalesce(1)
    prev = F.lag("rows").over(Window.orderBy("stage_order"))
    return (table.withColumn("loss", prev - F.col("rows"))
            .withColumn("loss_pct", F.when(prev != 0, F.bround(100.0 * (prev - F.col("rows")) / prev, 4))))


def without_copies(stored: DataFrame) -> tuple[DataFrame, int]:
    """One row of each set of equal rows of a stored table, and how many rows that leaves out; nulls are equal.

    Equal rows share a digest. Only digests are shuffled, and only the rows that
    share one are compared whole, unless there are too many of these.
    """
    marked = stored.withColumn("_digest", row_digest(stored.columns))
    shared = materialize(marked.groupBy("_digest").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1))
    if shared.count() > MOST_SHARED:
        distinct = materialize(stored.dropDuplicates())
        return distinct, stored.count() - distinct.count()
    digests = F.broadcast(shared.select("_digest"))
    distinct = materialize(marked.join(digests, "_digest", "left_semi").drop("_digest").dropDuplicates())
    alone = marked.join(digests, "_digest", "left_anti").drop("_digest")
    return alone.unionByName(distinct), (shared.agg(F.sum("_rows")).first()[0] or 0) - distinct.count()


def exclusion_ledger(df: DataFrame, rules: Sequence[tuple[str, Column | None]]) -> tuple[DataFrame, DataFrame]:
    """Apply ordered exclusion rules; return (ledger, survivors).

    A rule is (name, predicate) where the predicate marks rows to remove, or
    (name, None) for "exact duplicate", which comes last: of the rows still
    present, all copies of a row but one are removed (nulls compare equal).
    Each ledger row counts rows reaching the rule, rows removed by it and the
    % removed (4 dp).

    ``df`` is computed once: what each rule removes is counted while the rows
    that pass are written. No shuffle lies between the counts and the files, and
    Spark takes the counts of a written partition once, even if its task is run again.
    """
    spark = df.sparkSession
    checks = [(i, F.coalesce(pred, F.lit(False))) for i, (_, pred) in enumerate(rules) if pred is not None]
    first = F.lit(None).cast("int")
    for i, fails in reversed(checks):
        first = F.when(fails, F.lit(i)).otherwise(first)
    seen = Observation()
    tagged = df.withColumn("_rule", first).observe(
        seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col("_rule") == i).alias(f"rule{i}") for i, _ in checks])
    survivors = materialize(tagged.filter(F.col("_rule").isNull()).drop("_rule"))
    counts = seen.get
    removed = {i: counts[f"rule{i}"] for i, _ in checks}
    for i in range(len(rules)):
        if i not in removed:
            survivors, removed[i] = without_copies(survivors)
    rows, left = [], counts["rows"]
    for i, (name, _) in enumerate(rules):
        rows.append((i + 1, name, left, removed[i], left - removed[i]))
        left -= removed[i]
    ledger = spark.createDataFrame(rows, "rule_order int, rule string, rows_in long, removed long, rows_out long")
    share = F.when(F.col("rows_in") != 0, F.bround(100.0 * F.col("removed") / F.col("rows_in"), 4))
    return ledger.withColumn("pct_removed", share), survivors


def type_name(data_type) -> str:
    """Spark's simple type name; timestamps with or without a zone are both reported as 'timestamp'."""
    name = data_type.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def schema_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per table and column: type, rows, nulls, exact distinct non-null values, and type count per name.

    All tables are read into one long table of (column, value), which is counted
    in two levels: equal values are combined before the only large shuffle, and
    what is left of a column is counted before the small one.
    """
    spark = tables[0][1].sparkSession
    columns, long = [], None
    for name, df in tables:
        values = []
        for c in df.columns:
            kind, value = df.schema[c].dataType, F.col(f"`{c}`")
            # Adding zero turns the negative zero into the other one, which it equals.
            text = (value + F.lit(0.0)).cast("string") if kind.typeName() in ("double", "float") else value.cast("string")
            values.append(F.struct(F.lit(len(columns)).alias("_c"), text.alias("_value")))
            columns.append((len(columns), name, c, type_name(kind)))
        part = df.select(_stack(values).alias("_x")).select("_x.*")
        long = part if long is None else long.unionByName(part)
    counts = (long.groupBy("_c", "_value").agg(F.count(F.lit(1)).alias("_rows"))
              .groupBy("_c").agg(F.sum("_rows").alias("n_rows"), F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))).alias("n_nulls"),
                                 F.count("_value").alias("n_distinct")))
    spec = spark.createDataFrame(columns, "_c int, source string, column_name string, data_type string")
    types = spec.groupBy("column_name").agg(F.count_distinct("data_type").alias("n_types"))
    none = F.lit(0).cast("long")
    return spec.join(counts, "_c", "left").join(F.broadcast(types), "column_name").select(
        "source", "column_name", "data_type", *[F.coalesce(c, none).alias(c) for c in ("n_rows", "n_nulls", "n_distinct")], "n_types")


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that two rows share only if they agree in all ``columns``, nulls included."""
    values = [F.col(f"`{c}`") for c in columns]
    return F.struct(*[F.xxhash64(F.lit(seed), *[v.isNull() for v in values], *values).alias(f"h{seed}") for seed in (0, 1)])


def repeated_keys(layers: Sequence[tuple[str, DataFrame, Sequence[str]]], seen: Observation | None = None) -> DataFrame:
    """The digest of each key that several rows of a layer have, with the layer's number and that of the rows; stored.

    ``seen`` gets the number of all rows of each layer, as ``rows0`` and so on.
    They are summed after the shuffle, in the tasks that write the keys, so they
    need no pass of their own and a task that is run again counts once.
    """
    digests = None
    for i, (_, df, key) in enumerate(layers):
        part = df.select(F.lit(i).alias("_layer"), row_digest(key).alias("_key"))
        digests = part if digests is None else digests.unionByName(part)
    counts = digests.groupBy("_layer", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    if seen is not None:
        counts = counts.observe(seen, *[F.sum(F.when(F.col("_layer") == i, F.col("_rows"))).alias(f"rows{i}") for i in range(len(layers))])
    return materialize(counts.filter(F.col("_rows") > 1))


def _with_key(df: DataFrame, key: Sequence[str], digests: DataFrame) -> DataFrame:
    """Rows whose key has one of the ``digests``."""
    return df.withColumn("_key", row_digest(key)).join(broadcast_if_small(digests.select("_key")), "_key", "left_semi").drop("_key")


def duplicate_audit(layers: Sequence[tuple[str, DataFrame, Sequence[str]]], repeated: DataFrame | None = None,
                    seen: Observation | None = None) -> DataFrame:
    """Per layer: rows, surplus exact copies and surplus business-key copies, key % (6 dp); nulls are equal.

    Digests of all keys are counted in one shuffle, equal ones combined before
    it, so a key that is repeated many times costs no more than another. Copies
    of a row have its key too: only rows with a repeated key are compared whole,
    and layers without such keys are not read again. ``repeated`` and ``seen``
    are what ``repeated_keys`` gives, where that is known already.
    """
    if repeated is None:
        seen = Observation()
        repeated = repeated_keys(layers, seen)
    rows = [df.count() if seen is None else seen.get[f"rows{i}"] or 0 for i, (_, df, _) in enumerate(layers)]
    surplus = F.sum(F.col("_rows") - 1)
    of_keys = dict(repeated.groupBy("_layer").agg(surplus).collect())
    counted = repeated.sparkSession.createDataFrame(
        [(i, name, rows[i], of_keys.get(i, 0)) for i, (name, _, _) in enumerate(layers)], "_layer int, layer string, rows long, key_surplus long")
    copies = repeated.select("_layer", F.col("_key").alias("_row")).limit(0)
    for i, (_, df, key) in enumerate(layers):
        if i in of_keys:
            copies = copies.union(_with_key(df, key, repeated.filter(F.col("_layer") == i)).select(F.lit(i), row_digest(df.columns)))
    exact = copies.groupBy("_layer", "_row").agg(F.count(F.lit(1)).alias("_rows")).groupBy("_layer").agg(surplus.alias("exact_surplus"))
    return counted.join(exact, "_layer", "left").select(
        "layer", "rows", F.coalesce("exact_surplus", F.lit(0).cast("long")).alias("exact_surplus"), "key_surplus",
        F.when(F.col("rows") > 0, F.bround(100.0 * F.col("key_surplus") / F.col("rows"), 6)).otherwise(F.lit(0.0)).alias("key_pct"))


def repeated_key_samples(df: DataFrame, key: Sequence[str], repeated: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` rows whose business key repeats (a bounded sample for review), given the layer's ``repeated_keys``."""
    return _with_key(df, key, repeated.orderBy("_key").limit(n)).limit(n)


def code_format_audit(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Per code column: present, modal length (lowest on ties), wrong-length count, lost-zeros risk."""
    spark = df.sparkSession
    rows = []
    present = [c for c in widths if c in df.columns]
    if present:
        lens = df.select(_stack([F.struct(F.lit(c).alias("column_name"),
                                          F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)).alias("len"))
                                 for c in present]).alias("_x")).select("_x.*")
        per_len = lens.groupBy("column_name", "len").agg(F.count(F.lit(1)).alias("_c"))
        exp = spark.createDataFrame([(c, w) for c, w in widths.items()], "column_name string, expected_length int")
        stats = (per_len.join(F.broadcast(exp), "column_name")
                 .groupBy("column_name").agg(
                     F.min_by("len", F.struct(-F.col("_c"), F.col("len"))).cast("int").alias("modal_length"),
                     F.coalesce(F.sum(F.when(F.col("len") != F.col("expected_length"), F.col("_c"))), F.lit(0))
                     .cast("bigint").alias("wrong_length")))
    else:
        stats = spark.createDataFrame([], "column_name string, modal_length int, wrong_length bigint")
    for c, w in widths.items():
        is_text = c in df.columns and df.schema[c].dataType.simpleString() == "string"
        rows.append((c, w, c in df.columns, (c in df.columns) and not is_text))
    spec = spark.createDataFrame(rows, "column_name string, expected_length int, present boolean, zero_loss_risk boolean")
    return spec.join(F.broadcast(stats), "column_name", "left").select(
        "column_name", "expected_length", "present", "modal_length", "wrong_length", "zero_loss_risk")


def completeness(df: DataFrame, variables: Sequence[str], by: str | None = "month") -> DataFrame:
    """Null % per variable and period (or overall when ``by`` is None)."""
    keys = [by] if by else []
    agg = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(v).isNull()).alias(f"_n_{v}") for v in variables]
    per = df.groupBy(*keys).agg(*agg)
    rows = [F.struct(F.lit(v).alias("variable"), F.col(f"_n_{v}").alias("nulls")) for v in variables]
    return (per.select(*keys, "rows", _stack(rows).alias("_x")).select(*keys, "_x.variable", "rows", "_x.nulls")
            .withColumn("null_pct", 100.0 * F.col("nulls") / F.col("rows")))


def domain_violations(df: DataFrame, variables: dict[str, str], decimal_comma: Column,
                      lower: float = 0.0, upper: float = float("inf")) -> DataFrame:
    """Per numeric variable: values, negatives, zeros, out of bounds, non-numeric source text, min, max.

    ``variables`` maps the typed column to its delivered text column. Text is
    non-numeric when non-empty after trimming and not parseable in the row's
    dialect (the missing-number sentinel parses).
    """
    aggs = []
    for v, src in variables.items():
        x = F.col(v)
        t = C.clean_text(src)
        comma = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
        parsed = F.when(decimal_comma, comma).otherwise(t).try_cast("double")
        bad_text = F.col(src).isNotNull() & (F.trim(F.col(src)) != "") & parsed.isNull()
        aggs += [F.count(x).alias(f"{v}__n"), F.count_if(x < 0).alias(f"{v}__neg"), F.count_if(x == 0).alias(f"{v}__zero"),
                 F.count_if((x < lower) | (x > upper)).alias(f"{v}__oob"), F.count_if(bad_text).alias(f"{v}__nn"),
                 F.min(x).alias(f"{v}__min"), F.max(x).alias(f"{v}__max")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(v).alias("variable"), F.col(f"{v}__n").alias("n_values"), F.col(f"{v}__neg").alias("negatives"),
                     F.col(f"{v}__zero").alias("zeros"), F.col(f"{v}__oob").alias("out_of_bounds"),
                     F.col(f"{v}__nn").alias("non_numeric"), F.col(f"{v}__min").alias("min_value"),
                     F.col(f"{v}__max").alias("max_value")) for v in variables]
    return one.select(_stack(rows).alias("_x")).select("_x.*")


def unknown_codes(df: DataFrame, columns: Sequence[str], markers: Sequence[str] = UNKNOWN_MARKERS) -> DataFrame:
    """Count and % (4 dp) of codes that are null or one of the unknown markers once trimmed."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull() | F.trim(F.col(c)).isin(*markers)).alias(f"_u_{c}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_u_{c}").alias("unknown"))
            for c in columns]
    return (one.select(_stack(rows).alias("_x")).select("_x.*")
            .withColumn("unknown_pct", F.when(F.col("rows") > 0, F.bround(100.0 * F.col("unknown") / F.col("rows"), 4))))


def value_coherence(df: DataFrame, keys: Sequence[str] = ("office",), value: str = "cif_usd",
                    base: str = "fob_usd") -> DataFrame:
    """Per key: CIF/FOB ratio distribution (exact p01, median, p99) and counts below one or unusable."""
    keys = list(keys)
    ratio_ok = (F.col(base) > 0) & F.col(value).isNotNull()
    r = materialize(df.select(*keys, F.when(ratio_ok, F.col(value) / F.col(base)).alias("_ratio"),
                              F.col(base).alias("_base")))
    counts = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_ratio").alias("n_ratio"),
        F.count_if(F.col("_ratio") < 1).alias("below_one"),
        F.count_if(F.col("_base").isNull() | (F.col("_base") <= 0)).alias("fob_invalid"))
    pct = exact_percentiles(r, keys, "_ratio", [0.01, 0.5, 0.99], ["p01", "median", "p99"])
    return (keyed_join(counts, pct, keys, "left")
            .withColumn("below_one_pct", 100.0 * F.col("below_one") / F.col("rows"))
            .select(*keys, "rows", "n_ratio", "p01", "median", "p99", "below_one", "below_one_pct", "fob_invalid"))


def weight_coherence(df: DataFrame, keys: Sequence[str] = ("office",), gross: str = "gross_kg",
                     net: str = "net_kg") -> DataFrame:
    """Per key: gross/net median (exact), gross below net, zero net weights and a mixed-units flag."""
    keys = list(keys)
    ok = (F.col(net) > 0) & F.col(gross).isNotNull()
    r = materialize(df.select(*keys, F.when(ok, F.col(gross) / F.col(net)).alias("_ratio"), F.col(gross).alias("_g"),
                              F.col(net).alias("_n")))
    counts = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_ratio").alias("n_ratio"),
        F.count_if(F.col("_g") < F.col("_n")).alias("gross_below_net"),
        F.count_if(F.col("_n") == 0).alias("zero_net"),
        F.coalesce(F.bool_or((F.col("_ratio") > 100) | (F.col("_ratio") < 0.01)), F.lit(False)).alias("mixed_units"))
    med = exact_percentiles(r, keys, "_ratio", [0.5], ["median_ratio"])
    return (keyed_join(counts, med, keys, "left")
            .withColumn("gross_below_net_pct", 100.0 * F.col("gross_below_net") / F.col("rows"))
            .select(*keys, "rows", "n_ratio", "median_ratio", "gross_below_net", "gross_below_net_pct",
                    "zero_net", "mixed_units"))


def movement_quality(movements: DataFrame, keys: Sequence[str] = ("zone",),
                     flows: Sequence[str] = ("imports", "exports", "transshipment"),
                     category: str = "cargo_type", expected_types: int = 5) -> DataFrame:
    """Per series and flow: rows, negatives, zeros, range; plus months with fewer than the expected types."""
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in flows:
        aggs += [F.count_if(F.col(f) < 0).alias(f"{f}__neg"), F.count_if(F.col(f) == 0).alias(f"{f}__zero"),
                 F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    per = movements.groupBy(*keys).agg(*aggs)
    rows = [F.struct(F.lit(f).alias("flow"), F.col(f"{f}__neg").alias("negatives"), F.col(f"{f}__zero").alias("zeros"),
                     F.col(f"{f}__min").cast("double").alias("min_value"),
                     F.col(f"{f}__max").cast("double").alias("max_value")) for f in flows]
    long = per.select(*keys, "rows", _stack(rows).alias("_x")).select(*keys, "_x.flow", "rows", "_x.negatives",
                                                                       "_x.zeros", "_x.min_value", "_x.max_value")
    types = (movements.groupBy(*keys, "month").agg(F.count_distinct(category).alias("_t"))
             .groupBy(*keys).agg(F.count_if(F.col("_t") < expected_types).alias("months_short"),
                                 F.min("_t").alias("min_types"), F.max("_t").alias("max_types")))
    return keyed_join(long, types, keys, "left").select(
        *keys, "flow", "rows", "negatives", "zeros", "min_value", "max_value",
        F.col("months_short").cast("bigint"), F.col("min_types").cast("bigint"), F.col("max_types").cast("bigint"))


def forecast_eligibility(indicators: DataFrame, specs: DataFrame, names: Sequence[str], minimum: int = 36) -> DataFrame:
    """Per indicator of ``names``: observations, span, continuity, delay, eligibility.

    ``indicators`` is long (indicator, month, value); one without rows has no observations.
    """
    stats = (indicators.filter(F.col("value").isNotNull()).groupBy("indicator")
             .agg(F.count_distinct("month").alias("n_obs"), F.min("month").alias("first_month"),
                  F.max("month").alias("last_month")))
    listed = indicators.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("indicator"))
    out = listed.join(stats, "indicator", "left").join(
        F.broadcast(specs.select(F.col("variable").alias("indicator"), "delay_days")), "indicator", "left")
    span = F.months_between("last_month", "first_month").cast("bigint") + 1
    n_obs = F.coalesce("n_obs", F.lit(0)).cast("bigint")
    continuous = F.coalesce(n_obs == span, F.lit(False))
    return out.select("indicator", n_obs.alias("n_obs"), "first_month", "last_month", continuous.alias("continuous"),
                      F.col("delay_days").cast("int"), ((n_obs >= minimum) & continuous).alias("eligible"))
