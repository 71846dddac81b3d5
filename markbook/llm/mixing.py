"""Mixing documents to target weights by iterative proportional fitting.

Documents carry several labels, such as source, language and topic, and each
label has a target share of all tokens for each of its values. Weights that
meet the targets of all labels at once are found by raking: scale the weights
until the first label meets its targets, then the second, and so on, and
again, until nothing moves. Within a round of labels the weights depend on a
document's combination of labels only, so raking works on one row for each
combination, whatever the number of documents.

A weight is the probability that a document is drawn, so none exceeds 1: what is
too rare for its target is taken whole. Then some targets can't be met, and every
document is told how far its labels are from theirs. Draws follow from a hash of the id, so
that a task that runs again draws the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.stages import stored


#: Rounds that one job rakes.
ROUNDS_AT_ONCE = 3
#: Parts of all tokens that a value may miss its target by.
CLOSE = 1e-4
#: The largest gap still falls if a job leaves less than this part of it.
FALLING = 0.99


def word_count(text_column: str) -> Column:
    """Words of a text, at least 1, as its number of tokens."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return F.greatest(F.size(F.split(F.trim(text), r"\s+")), F.lit(1)).cast("long")


def flattened(tokens: Column, power: float) -> Column:
    """Target of a value before scaling: its tokens to a power below 1, which
    lifts rare values and keeps frequent ones first."""
    return F.pow(tokens, F.lit(power))


def _share(label: str, total: float) -> Column:
    """The part of the wanted tokens that a cell's value of ``label`` has now."""
    return F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(label)) / F.lit(total)


def raked(cells: DataFrame, labels: Sequence[str], targets: dict[str, DataFrame], keep: float) -> DataFrame:
    """``cells`` (one row for each combination of ``labels``, with ``tokens``)
    and the ``probability`` that keeps the part ``keep`` of all tokens and makes
    it meet the targets; ``gap`` is the largest distance left between the share
    of one of the cell's values and its target.

    ``targets[label]`` has the columns ``value`` and ``share``; shares add up
    to 1. Raking ends when the largest gap is below ``CLOSE`` or no longer
    falls, as targets may ask for more than there is."""
    total = float(keep * (cells.agg(F.sum("tokens")).first()[0] or 0)) or 1.0
    for label in labels:
        goal = targets[label].select(F.col("value").alias("_value"), F.col("share").alias(f"_share_{label}"))
        cells = cells.join(goal, F.col(label).eqNullSafe(F.col("_value"))).drop("_value")
    cells = cells.withColumn("probability", F.lit(float(keep)))
    largest = None
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            cells = cells.withColumn("gap", F.lit(0.0))
            for label in labels:
                goal = F.col(f"_share_{label}")
                cells = cells.withColumn("_now", _share(label, total)).withColumns({
                    "gap": F.greatest("gap", F.abs(F.col("_now") - goal)),
                    "probability": F.least(F.lit(1.0), F.col("probability") * goal / F.col("_now"))}).drop("_now")
        cells = stored(cells, "mixing-probabilities")
        before, largest = largest, cells.agg(F.max("gap")).first()[0]
        if largest is None or largest < CLOSE or before is not None and largest > FALLING * before:
            break
    left = F.greatest(F.lit(0.0), *[F.abs(_share(label, total) - F.col(f"_share_{label}")) for label in labels])
    return stored(cells.withColumn("gap", left).select(*labels, "tokens", "gap", "probability"), "mixing-weights")


def with_mix(documents: DataFrame, labels: Sequence[str], tokens: Column, power: float = 0.8, keep: float = 0.8,
             targets: dict[str, DataFrame] | None = None, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """``documents`` with the columns ``gap``, ``probability`` and ``selected``;
    columns that are called so are replaced. About the part ``keep`` of all tokens
    is selected. ``gap`` tells how far, in parts of these, a label of the document
    is from its target.

    A label without given targets aims at its own token counts, flattened by
    ``power``. Null is a value like any other. Rows without an id are drawn
    all or none. ``documents`` is read twice."""
    names = [f"_label_{i}" for i in range(len(labels))]
    known = documents.drop("gap", "probability", "selected")
    keys = [F.col(label).alias(name) for label, name in zip(labels, names)]
    cells = stored(known.select(*keys, tokens.alias("tokens")).groupBy(*names).agg(F.sum("tokens").alias("tokens")),
                   "mixing-cells")
    goals = {}
    for label, name in zip(labels, names):
        if targets and label in targets:
            goals[name] = targets[label]
        else:
            wanted = cells.groupBy(F.col(name).alias("value")).agg(flattened(F.sum("tokens"), power).alias("wanted"))
            whole = wanted.agg(F.sum("wanted")).first()[0] or 1.0
            goals[name] = wanted.select("value", (F.col("wanted") / whole).alias("share"))
    cells = raked(cells, names, goals, keep)
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 11) / F.lit(float(1 << 53))
    same = F.lit(True)
    for label, name in zip(labels, names):
        same = same & known[label].eqNullSafe(cells[name])
    return (known.join(cells.withColumnRenamed("tokens", "_tokens"), same)
                 .select(*[known[c] for c in known.columns], cells["gap"], cells["probability"])
                 .withColumn("selected", draw < F.col("probability")))
