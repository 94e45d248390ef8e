"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

1. A word budget is allocated to the sources by weight, capped at ``max_copies`` times each source's size.
2. A source's target divided by its size is the expected number of copies of each of its documents. The integer part
   is guaranteed, and the fractional part is the probability of one extra copy.
3. Two documents with fractional probabilities are paired, and expected words are randomly transferred between them
   until one probability is 0 or 1. This preserves both the pair's total and each document's expectation.
4. The unresolved document advances to the next pairing, in a tree aggregation with a few dozen documents per node.

Only the last unresolved document of a source is rounded independently, so the source misses its target by less than
that document's word count. With independent sampling, the error would grow with the size of the source.

Only built-in DataFrame functions are used. Random draws are hash-based, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.documents import with_result_column, unique_column_name
from coldtrail.llm.ranks import with_rank
from coldtrail.workspace import broadcast_if_small, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNIT_TYPE = "STRUCT<doc: BIGINT, edition: BIGINT>"


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix.

    - ``budget_share``: word budget of the mix, as a fraction of the corpus word count.
    - ``max_copies``: maximum copies per document, which also caps each target at this multiple of its source's size.
    - ``seed``: random seed. A different seed gives a different mix with the same targets.
    - ``fan_in``: approximate number of unresolved documents combined in each tree node.
    """

    budget_share: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "budget_share must be 0 or more, max_copies 1 or more and fan_in 2 or more"
            )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    rule: MixConfig = MixConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    output_col: str = "mix",
) -> DataFrame:
    """Add a struct column with each row's number of copies in the mix, given ``weights`` (``source``, ``weight``).

    The struct has the row's ``size`` in words, its source's ``source_size`` and ``target``, the row's ``copies``, and
    the words ``taken``. A null source is treated like any other. A source without a positive, finite weight gets a
    target of zero, and the weights of a source listed more than once are summed. Rows without words are never sampled.
    Duplicate rows (same id, text and source) all count towards the size and are rounded together as one document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = F.col(source_col).cast("string")
    unit_key = F.struct(
        F.col(id_col).cast("bigint").alias("doc"),
        F.xxhash64(text, source).alias("edition"),
    )
    word_count = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint").alias("size")
    units = materialize(
        docs.groupBy(
            unit_key.alias("unit"), _null_safe_source_key(source), word_count
        ).agg(F.count("*").alias("rows"))
    )

    unit_words = F.col("size") * F.col("rows")
    source_sizes = units.groupBy("origin").agg(
        F.sum(unit_words).alias("source_size"), F.count("*").alias("members")
    )
    sources = _allocate_targets(source_sizes, weights, rule)
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    planned = units.join(broadcast_if_small(sources), "origin").withColumns(
        {
            "certain": F.floor(expected_copies),
            "chance": expected_copies - F.floor(expected_copies),
            "words": unit_words,
        }
    )
    max_source_units = sources.select(F.max("members")).first()[0] or 0
    rounded_up = _apply_dependent_rounding(
        planned.where("chance > 0"), max_source_units, rule
    ).withColumn("extra", F.lit(1))

    copies = (F.col("certain") + F.coalesce("extra", F.lit(0))).cast("int")
    result = F.struct(
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    results = planned.join(rounded_up, "unit", "left").select(
        F.col("unit").alias(key_col), result.alias(result_col)
    )
    return with_result_column(
        docs.withColumn(key_col, unit_key).join(results, key_col, "left").drop(key_col),
        output_col,
        F.col(result_col),
        result_col,
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    rule: MixConfig = MixConfig(),
    *,
    copy_col: str = "copy",
    **columns: str,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated according to :func:`plan_mix` and a 1-based copy number."""
    plan_col = unique_column_name(docs, "plan")
    copies = F.col(plan_col)["copies"]
    sampled = plan_mix(docs, weights, rule, output_col=plan_col, **columns).where(
        copies > 0
    )
    return with_result_column(
        sampled, copy_col, F.explode(F.sequence(F.lit(1), copies)), plan_col
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted in code-point order with null last."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("rank") % len(pattern)).cast("int"),
    )
    return with_rank(sources, F.asc_nulls_last("source")).select(
        "source", weight.alias("weight")
    )


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(source.alias("name")).alias("origin")


def _allocate_targets(
    source_sizes: DataFrame, weights: DataFrame, rule: MixConfig
) -> DataFrame:
    """Add each source's ``target``, redistributing the excess of capped sources until no more reach their cap."""
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * rule.max_copies
    grouped_weights = weights.where((weight > 0) & (weight < float("inf"))).groupBy(
        _null_safe_source_key(F.col("source").cast("string"))
    )
    sources = materialize(
        source_sizes.join(
            grouped_weights.agg(F.sum(weight).alias("weight")), "origin", "left"
        ).fillna(0, ["weight"])
    )
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum("source_size") * rule.budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        totals = sources.select(
            F.count_if(is_capped), remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        n_capped, remaining_words, uncapped_weight = totals.first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = max(remaining_words / uncapped_weight, words_per_weight)
        prev_n_capped = n_capped


def _apply_dependent_rounding(
    units: DataFrame, max_source_units: int, rule: MixConfig
) -> DataFrame:
    """Return the ``unit`` keys whose ``chance`` is rounded up. A source's leaf count scales with its unit count."""
    leaf_id = F.pmod(
        F.xxhash64("unit", F.lit(rule.seed)), F.ceil(F.col("members") / rule.fan_in)
    )
    entry = _entry(
        F.col("unit"), F.col("words").cast("double"), F.col("words") * F.col("chance")
    )
    unresolved = units.select("origin", leaf_id.alias("node"), entry.alias("open"))
    rounded_up = []
    for level in count(1):
        nodes = materialize(_round_tree_level(unresolved, rule.seed, level))
        rounded_up.append(nodes.select(F.explode("raised").alias("unit")))
        unresolved = nodes.select(
            "origin", F.expr(f"node div {rule.fan_in}").alias("node"), "open"
        )
        if rule.fan_in**level >= max_source_units:
            break
    last = F.col("open")
    rounded_up.append(
        unresolved.where(
            _uniform_draw(last, rule.seed, 0) * last["words"] < last["mass"]
        ).select("open.unit")
    )
    return reduce(DataFrame.union, rounded_up)


def _entry(unit: Column, words: Column, mass: Column) -> Column:
    """Build the struct for an unresolved document. ``mass`` is its extra-copy probability times its ``words``."""
    return F.struct(unit.alias("unit"), words.alias("words"), mass.alias("mass"))


def _uniform_draw(entry: Column, seed: int, level: int) -> Column:
    """Return a hash-based uniform value in [0, 1), independent for each document and level."""
    return (
        F.shiftrightunsigned(F.xxhash64(entry["unit"], F.lit(seed), F.lit(level)), 11)
        / 2.0**53
    )


def _round_tree_level(unresolved: DataFrame, seed: int, level: int) -> DataFrame:
    """Return, for each node, the units that were rounded up (``raised``) and the one left unresolved (``open``)."""

    def make_state(open_entry: Column, rounded_up: Column) -> Column:
        return F.struct(open_entry.alias("open"), rounded_up.alias("raised"))

    def round_pair(acc: Column, incoming: Column) -> Column:
        pivot, rounded_up = acc["open"], acc["raised"]
        total_mass = pivot["mass"] + incoming["mass"]

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            remainder = _entry(
                donor["unit"], donor["words"], total_mass - receiver["words"]
            )
            receiver_up = remainder, F.array_append(rounded_up, receiver["unit"])
            donor_down = (
                _entry(receiver["unit"], receiver["words"], total_mass),
                rounded_up,
            )
            return F.when(
                total_mass >= receiver["words"], make_state(*receiver_up)
            ).otherwise(make_state(*donor_down))

        # The pivot ends at its maximum or minimum feasible mass, with probabilities that preserve its expectation.
        max_mass = F.least(total_mass, pivot["words"])
        min_mass = F.greatest(total_mass - incoming["words"], F.lit(0.0))
        pivot_receives = (
            _uniform_draw(incoming, seed, level) * (max_mass - min_mass)
            < pivot["mass"] - min_mass
        )
        return F.when(pivot_receives, transfer_mass(pivot, incoming)).otherwise(
            transfer_mass(incoming, pivot)
        )

    nodes = unresolved.groupBy("origin", "node").agg(
        F.sort_array(F.collect_list("open")).alias("entries")
    )
    initial_state = make_state(
        F.get("entries", 0), F.array().cast(f"ARRAY<{_UNIT_TYPE}>")
    )
    final_state = F.aggregate(
        F.slice("entries", 2, F.size("entries")), initial_state, round_pair
    )
    return nodes.select("origin", "node", F.inline(F.array(final_state)))
