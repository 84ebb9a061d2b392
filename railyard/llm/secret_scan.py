"""Secret scans driven by a trigram index.

Every rule is a regular expression. The trigrams that a match must contain give a Boolean
query: alternatives, each a set of trigrams that all have to occur. An inverted index
lists the documents of each trigram that some rule asks for. Intersecting those lists
leaves the candidates on which the expression itself runs. A rule without mandatory
trigrams, such as a run of hexadecimal digits, scans every document.

Everything runs inside Spark SQL. Patterns are valid both for Java and for Python, which
only takes them apart.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.session import read_table


class Rule(NamedTuple):
    """A kind of secret: matches whose `group` has fewer than `least` characters don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)

_GAP = "\0"
_MOST_SKELETONS = 256
_MOST_CHOICES = 8

_SPANS = "array<struct<start:int,rule:int,end:int>>"


def _skeletons(parsed) -> set[str]:
    """The texts an expression can match, with gaps where anything may stand."""
    result = {""}
    for op, value in parsed:
        if op is ops.LITERAL:
            parts = {chr(value)}
        elif op is ops.IN and len(value) <= _MOST_CHOICES and all(kind is ops.LITERAL for kind, _ in value):
            parts = {chr(code) for _, code in value}
        elif op is ops.BRANCH:
            parts = set().union(*map(_skeletons, value[1]))
        elif op is ops.SUBPATTERN:
            parts = _skeletons(value[-1])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] == 1:
            parts = _skeletons(value[2]) | ({""} if value[0] == 0 else set())
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
            parts = {part + _GAP for part in _skeletons(value[2])}
        else:
            parts = {_GAP}
        result = {before + part for before in result for part in parts}
        if len(result) > _MOST_SKELETONS:
            return {_GAP}
    return result


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams, one of which every match contains; empty if there are none."""
    found = {
        frozenset(run[at : at + 3] for run in skeleton.lower().split(_GAP) for at in range(len(run) - 2))
        for skeleton in _skeletons(parser.parse(pattern))
    }
    if frozenset() in found:
        return []
    return sorted((one for one in found if not any(other < one for other in found)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings (`trigram`, `_doc`): the ids of the documents that hold each trigram in any letter case."""
    wanted = F.array(*map(F.lit, trigrams)) if trigrams else F.array().cast("array<string>")
    # The outer array binds the lower-cased text to a variable, so that it is made once.
    held = F.transform(F.array(F.lower(text_col)), lambda text: F.filter(wanted, lambda part: F.contains(text, part)))
    return docs.select(F.col(id_col).alias("_doc"), F.explode(held[0]).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(`_doc`, `_rules`): the rules whose trigram query a document's postings satisfy."""
    terms = [
        (trigram, kind, branch, len(needed))
        for kind, branches in queries.items()
        for branch, needed in enumerate(branches)
        for trigram in needed
    ]
    table = index.sparkSession.createDataFrame(terms, "trigram string, kind string, branch int, needed int")
    return (
        index.distinct()
        .join(F.broadcast(table), "trigram")
        .groupBy("_doc", "kind", "branch", "needed")
        .count()
        .filter(F.col("count") == F.col("needed"))
        .groupBy("_doc")
        .agg(F.collect_set("kind").alias("_rules"))
    )


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Where the rule matches, from left to right without overlaps, in code points."""
    none = F.array().cast(_SPANS)
    start_state = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def place(found: Column) -> Column:
        gaps = F.split(text, rule.pattern, -1)

        def step(state: Column, match: Column) -> Column:
            start = state["at"] + F.char_length(match["gap"])
            end = start + F.char_length(match["whole"])
            span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
            counts = F.char_length(match["part"]) >= rule.least
            return F.struct(end.alias("at"), F.when(counts, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

        pieces = F.arrays_zip(F.slice(gaps, 1, F.size(found["whole"])).alias("gap"), found["whole"], found["part"])
        return F.when(F.size(found["whole"]) == 0, none).otherwise(
            F.aggregate(pieces, start_state, step, lambda state: state["found"])
        )

    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    return F.transform(F.array(F.struct(whole.alias("whole"), part.alias("part"))), place)[0]


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of `docs`: `id_col` and `spans`, the secrets in order of their start.

    A span has `start`, `rule` (its number in `rules`) and `end`, counted in code points
    with the end exclusive. Each rule's matches don't overlap; those of different rules
    may. A missing text has no spans. Repeated rows are each answered.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({trigram for branches in queries.values() for needed in branches for trigram in needed})
    found = candidates(trigram_index(docs, trigrams, id_col=id_col, text_col=text_col), queries)

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    joined = rows.join(found, F.col(id_col).eqNullSafe(F.col("_doc")), "left")
    spans = [
        F.when(F.array_contains("_rules", rule.kind), _spans(F.col("_text"), rule, number)).otherwise(F.array().cast(_SPANS))
        if queries[rule.kind]
        else _spans(F.col("_text"), rule, number)
        for number, rule in enumerate(rules)
    ]
    return joined.select(id_col, F.array_sort(F.concat(*spans)).alias("spans"))


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """The spans as kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"])), ",")


def _number_of(spans: Column, rule: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["rule"] == rule)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the base kinds, a digest of their places, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [_number_of(F.col("spans"), number).alias(f"n_{rule.kind}") for number, rule in enumerate(BASE_RULES)]
    base = F.filter("spans", lambda span: span["rule"] < len(BASE_RULES))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base, RULES), 256).alias("base_sha256"), _listed(F.col("spans"), RULES).alias("spans")
    )
