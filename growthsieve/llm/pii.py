"""PII detection and redaction using gradient-boosted trees over candidate spans.

Email addresses, IPv4 addresses, card numbers and international phone numbers that pass rule-based validation are
always reported. High-recall generators produce additional, overlapping candidate spans. Gradient-boosted trees score
these on format and context features, and a per-kind threshold, calibrated on held-out examples, filters them.

The trees are trained with Spark ML and then converted to a single SQL expression. Inference is therefore a plain
projection: no Python runs on the executors, and no text is shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    exists,
    explode_outer,
    expr,
    floor,
    lit,
    map_from_arrays,
    pmod,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from growthsieve.execution import materialize_as_parquet
from growthsieve.functions import ColumnOrName
from growthsieve.llm.batches import row_struct, text_or_empty
from growthsieve.llm.pii_candidates import (
    RULE_BASED_GENERATORS,
    CANDIDATE_GENERATORS,
    features,
    is_valid,
)
from growthsieve.llm.spans import drop_nested_spans, find_spans, replace_spans

RULE_BASED_KINDS = [generator.kind for generator in RULE_BASED_GENERATORS]
KINDS = list(
    dict.fromkeys(
        generator.kind for generator in (*RULE_BASED_GENERATORS, *CANDIDATE_GENERATORS)
    )
)
_THRESHOLD_STEP = 0.05
_BROADCAST_BLOCK_SIZE_KEY = "spark.broadcast.blockSize"


@dataclass(frozen=True)
class PiiModel:
    """The ensemble's ``margin`` as SQL over a feature array ``f``, and the minimum margin to redact for each kind."""

    margin: str
    thresholds: dict[str, float]


def fit_pii_model(
    examples: DataFrame,
    max_training_rows: int = 50_000,
    trees: int = 16,
    depth: int = 6,
    miss_cost: float = 2.0,
) -> PiiModel:
    """Train a model on rows of ``text`` and labeled PII ``spans``, each span with a ``start`` and ``end``.

    A candidate is positive if it exactly matches a labeled span and negative if it overlaps none. The trees are
    trained on at most ``max_training_rows`` candidates, sampled by hash from two thirds of the texts. All candidates
    in the held-out third are used to calibrate a minimum-cost threshold per kind, where a false negative costs
    ``miss_cost`` times as much as a false positive. If there are no training candidates, the model selects nothing.
    """
    candidates = materialize_as_parquet(_label_candidates(examples))
    is_held_out = pmod("text_hash", lit(3)) == 0
    train_df = (
        candidates.filter(~is_held_out)
        .orderBy("text_hash", "f", "label")
        .limit(max_training_rows)
    )
    if train_df.isEmpty():
        return PiiModel("0.0D", {})
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    # Each level of each tree runs as a separate job. Training on the bounded sample in a single partition is fastest
    # and gives the same model on any cluster.
    with _limit_driver_memory(examples.sparkSession):
        gbt_model = gbt.fit(
            train_df.coalesce(1).select(
                array_to_vector(col("f")).alias("features"), "label"
            )
        )
    margin_sql = " + ".join(
        f"{weight!r}D * {_subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    histograms = defaultdict(Counter)
    # Wrap the trees in a lambda so they are interpreted. Otherwise the driver would run codegen for every node.
    bin_col = floor(
        expr(f"transform(array(f), f -> {margin_sql})[0]") / _THRESHOLD_STEP
    ).alias("step")
    for kind, bin_idx, label, count in (
        candidates.filter(is_held_out)
        .groupBy("kind", bin_col, "label")
        .count()
        .collect()
    ):
        histograms[kind][bin_idx, label] = count
    return PiiModel(
        margin_sql,
        {
            gen.kind: _min_cost_threshold(histograms[gen.kind], miss_cost)
            for gen in CANDIDATE_GENERATORS
        },
    )


def find_pii(
    docs: DataFrame, model: PiiModel, keep: Sequence[ColumnOrName] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` in each full text, sorted by start, then by ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. All valid rule-based matches are
    included, even if they overlap; a model-selected span is dropped if another span contains it. Null or empty text
    has no spans. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    thresholds = map_from_arrays(
        lit(list(model.thresholds)), lit(list(model.thresholds.values()))
    )
    thresholds = thresholds.cast("map<string, double>")

    def apply_threshold(span: Column, margin: Column) -> Column:
        return when(margin >= try_element_at(thresholds, span["kind"]), span)

    model_spans = array_compact(
        zip_with(
            "proposed.span",
            expr(f"transform(features, f -> {model.margin})"),
            apply_threshold,
        )
    )
    return (
        docs.select(struct(*keep).alias("kept"), text_or_empty())
        .withColumn("proposed", find_spans(text, CANDIDATE_GENERATORS))
        .withColumn("features", transform("proposed", features))
        .withColumn(
            "spans",
            concat(
                F.filter(find_spans(text, RULE_BASED_GENERATORS), is_valid)["span"],
                model_spans,
            ),
        )
        .select(
            "kept.*",
            drop_nested_spans(col("spans"), KINDS, RULE_BASED_KINDS).alias("spans"),
        )
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return all rows with :func:`find_pii` spans replaced by markers such as ``[EMAIL]``. Null text stays null."""
    text = col("row.text")
    redacted = when(size("spans") > 0, replace_spans(text, col("spans"))).otherwise(
        text
    )
    spans_df = find_pii(docs, model, keep=[row_struct()])
    return spans_df.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


@contextmanager
def _limit_driver_memory(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size, then restore it and trigger garbage collection on the driver.

    Boosting creates hundreds of tiny broadcasts. Each allocates a full block (4 MB by default), and for arrays of that
    size the JVM grows the driver heap instead of running GC. Only after a GC does Spark clean up the broadcasts and
    shuffles of finished jobs, and the JVM release the extra heap.
    """
    conf = spark.sparkContext._conf
    original_block_size = conf.get(_BROADCAST_BLOCK_SIZE_KEY, "4m")
    conf.set(_BROADCAST_BLOCK_SIZE_KEY, "128k")
    try:
        yield
    finally:
        conf.set(_BROADCAST_BLOCK_SIZE_KEY, original_block_size)
    spark._jvm.System.gc()


def _label_candidates(examples: DataFrame) -> DataFrame:
    start = col("match.span.start")
    end = col("match.span.end")
    is_exact_match = exists(
        "spans", lambda span: (span["start"] == start) & (span["end"] == end)
    )
    has_overlap = exists(
        "spans", lambda span: (span["start"] < end) & (span["end"] > start)
    )
    return (
        examples.select(text_or_empty(), "spans")
        .withColumn(
            "match", explode_outer(find_spans(col("text"), CANDIDATE_GENERATORS))
        )
        .filter(
            col("match").isNotNull() & (is_exact_match | ~has_overlap.eqNullSafe(True))
        )
        .select(
            xxhash64("text").alias("text_hash"),
            "match.span.kind",
            features(col("match")).alias("f"),
            is_exact_match.eqNullSafe(True).cast("double").alias("label"),
        )
    )


def _subtree_to_sql(lines: Iterator[str]) -> str:
    """Consume one subtree from the lines of Spark's ``toDebugString`` output and convert it to SQL.

    A subtree is either a ``Predict: v`` leaf or a pair of ``If (feature i <= x)`` and ``Else`` branches.
    """
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return f"{tokens[1]}D"
    when_true = _subtree_to_sql(lines)
    _ = next(lines)
    when_false = _subtree_to_sql(lines)
    return f"if(f[{tokens[2]}] <= {tokens[4]}D, {when_true}, {when_false})"


def _min_cost_threshold(histogram: Counter, miss_cost: float) -> float:
    """Return the minimum-cost threshold. Ties go to the one closest to zero, the model's own decision boundary."""

    def cost(cutoff: int) -> float:
        return sum(
            n * (miss_cost * (idx < cutoff) if label else idx >= cutoff)
            for (idx, label), n in histogram.items()
        )

    cutoffs = {0, *(idx + offset for idx, _ in histogram for offset in (0, 1))}
    return _THRESHOLD_STEP * min(
        cutoffs, key=lambda cutoff: (cost(cutoff), abs(cutoff), cutoff)
    )
