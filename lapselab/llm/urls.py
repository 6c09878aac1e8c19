"""Judge pages by their addresses: host rules first, then text patterns."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.tables import read


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a regular expression over host + path; ``words`` are the literal
    tokens that every address it matches has as whole tokens.  Among matching rules the
    highest ``rank`` wins, then the longest name.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0


def host_rule(host: str, path: str, verdict: str) -> Rule:
    """Fits ``host`` and its subdomains where the page's path starts with ``path``."""
    quoted = (host + path).replace(".", r"\.")
    whole = path.rpartition("/")[0]  # what follows the last slash may go on in the address
    return Rule(host + path, verdict, rf"^([^/]*\.)?{quoted}", tuple(_words(f"{host}{whole}")), rank=1)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """Fits addresses with ``word`` as a token of host or path."""
    return Rule(word, verdict, rf"(?i)(^|[^0-9a-z]){word}([^0-9a-z]|$)", (word,))


def _words(text: str) -> list[str]:
    return [w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split() if w.isascii()]


# Words that mark gambling, adult and piracy sites in a host or path.
UNWANTED = ["bet", "casino", "crack", "escort", "jackpot", "poker", "porn", "slots", "torrent", "warez", "xxx"]


def judge(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    Each rule is filed under its rarest word, counted over the addresses given.  The
    tokens of an address fetch the rules filed under them, and only these run their
    regular expression.  Rules without a word are tried on every address.

    A page that no rule fits has no rule and is allowed; so is a page whose address is
    null or has no ``://``, with empty host and path.  Columns of these four names are
    replaced, others kept.  Rows may repeat.
    """
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*own, lower.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.split(F.lower(address), "[^0-9a-z]+"))

    vocabulary = sorted({w for r in rules for w in r.words})
    met = split.select(F.explode(F.filter(tokens, lambda t: t.isin(vocabulary))).alias("word"))
    counts = dict(met.groupBy("word").count().collect())  # at most one row for each word of the rules
    index = defaultdict(list)
    for r in rules:
        filed_under = min(r.words, key=lambda w: (counts.get(w, 0), w), default="")
        index[filed_under].append(
            {"rank": r.rank, "size": len(r.name), "name": r.name, "verdict": r.verdict, "pattern": r.pattern}
        )
    rule_type = "struct<rank:int,size:int,name:string,verdict:string,pattern:string>"
    lookup = F.from_json(F.lit(json.dumps(index)), f"map<string,array<{rule_type}>>")
    fetched = F.flatten(
        F.filter(
            F.transform(F.array_union(tokens, F.array(F.lit(""))), lambda t: F.try_element_at(lookup, t)),
            lambda found: found.isNotNull(),
        )
    )
    best = F.array_max(F.filter(fetched, lambda r: F.regexp(address, r["pattern"])))
    judged = split.withColumn("_best", best)
    return judged.select(
        *[F.col(f"`{c}`") for c in split.columns],
        F.col("_best.name").alias("rule"),
        F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"),
    )


HOST_RULES = [
    host_rule("com", "/", "allow"),
    host_rule("example.com", "/en/", "block"),
    host_rule("www.example.com", "/en/", "allow"),
    host_rule("net", "/es/", "block"),
    host_rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path, deciding host rule and verdict."""
    judged = judge(read(spark, sf_dir, "pages").select("page_id", "url"), HOST_RULES + [word_rule(w) for w in UNWANTED])
    named = F.when(F.col("rule").isin([r.name for r in HOST_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", named.alias("rule"), "verdict", F.col("rule").alias("decided_by"))
