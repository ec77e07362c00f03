"""Document quality by a sparse ensemble of rules over text statistics.

A small random forest is grown on labelled documents. Every path from a root
to a node is a conjunction of thresholds, hence a rule; a logistic regression
with lasso penalty gives most rules no weight. The rest compile into one Spark
column expression, so scoring stays inside generated code.

Training runs on Spark over all labelled rows; only the forest's nodes and the
weights reach Spark's driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import saved

TREES, DEPTH, PENALTY = 16, 3, 0.0005
Rule = tuple[tuple[str, bool, float], ...]


def statistics(text: str = "text") -> dict[str, Column]:
    """Statistics of a whole text; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    chars = F.char_length(whole)

    def share(pattern: str) -> Column:
        return (chars - F.char_length(F.regexp_replace(whole, pattern, ""))) / F.greatest(chars, F.lit(1))

    words = F.split(whole, r"\s+")
    # Words equal to the one before, counted in one pass.
    repeats = F.aggregate(
        words, F.struct(F.lit("").alias("last"), F.lit(0).alias("n")),
        lambda s, w: F.struct(w.alias("last"), (s["n"] + F.when((w == s["last"]) & (w != ""), 1).otherwise(0)).alias("n")),
        lambda s: s["n"])
    return {"log_chars": F.log1p(chars), "capitals": share(r"\p{Lu}+"), "symbols": share(r"[^\p{L}\p{N}\s.,;:'\x22()-]+"),
            "digits": share(r"\p{N}+"), "spaces": share(r"\s+"), "repeats": repeats / F.size(words)}


def _paths(node, names: list[str], above: Rule = ()) -> list[Rule]:
    """Rules of all nodes under a tree's node."""
    found = [above] if above else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, value = names[node.split().featureIndex()], float(node.split().threshold())
        found += _paths(node.leftChild(), names, (*above, (name, True, value)))
        found += _paths(node.rightChild(), names, (*above, (name, False, value)))
    return found


def rule_column(rule: Rule) -> Column:
    """1 where every threshold of the rule holds, else 0."""
    held = F.lit(True)
    for name, below, value in rule:
        held = held & ((F.col(name) <= value) if below else (F.col(name) > value))
    return held.cast("double")


def fit_rules(measured: DataFrame, names: list[str], seed: int = 11) -> tuple[float, dict[Rule, float]]:
    """Intercept and weight by rule from rows with the statistics and a ``label`` of 0 or 1.

    Without rows nothing speaks against a document: the intercept is large.
    With one label only, so is its sign.
    """
    labels = {r[0] for r in measured.select("label").distinct().collect()}
    if len(labels) < 2:
        return (-5.0 if labels == {0.0} else 5.0), {}
    vectors = measured.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=seed).fit(vectors)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _paths(tree._java_obj.rootNode(), names)))
    held = measured.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(held)
    return float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients) if w}


def score_column(intercept: float, weights: dict[Rule, float]) -> Column:
    """Probability of a good document over columns named as the statistics."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + rule_column(rule) * weight
    return 1 / (1 + F.exp(-total))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each document, written once for training and scoring."""
    return saved(docs.select("doc_id", *[c.alias(n) for n, c in statistics().items()]))


def train(measured: DataFrame, labels: DataFrame) -> Column:
    """The score as a column over the statistics, learnt from labels outside the held-out fifth."""
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label")).distinct()
    rows = saved(measured.join(known, "doc_id").where(~held_out()))
    return score_column(*fit_rules(rows, list(statistics())))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    The score depends on the text alone, so equal texts score alike; null and
    empty texts are scored as having no characters. Labels other than 0 and 1
    are not used. ``predicted`` is 1 from ``threshold`` on.
    """
    measured = measure(docs)
    scored = measured.withColumn("score", train(measured, labels))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns.

    The rules are evaluated in the scan; texts are not shuffled.
    """
    score = train(measure(docs), labels)
    own = F.struct(*docs.columns).alias("document")
    return (docs.select(own, *[c.alias(n) for n, c in statistics().items()])
            .where(score >= threshold).select("document.*"))
