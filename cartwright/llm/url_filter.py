"""URL filter: many pattern rules, of which each URL is tested against only a few.

A rule names a host, with all its subdomains, and what the path starts with; ``*`` in the path
stands for any text. Every rule is filed under the rarest of the literal tokens that a fitting
URL must contain. The tokens of a URL fetch the rules filed under them, and only those run their
regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Runs of other characters than ASCII punctuation and white space.
TOKEN = r"[^\x00-/:-@\[-`{-\x7f]+"
_TOKENS = re.compile(TOKEN)
#: Rules are sent to every worker, so their number is limited.
MOST_RULES = 200_000


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host followed by the start of a path, such as ``example.org/news/``."""

    pattern: str
    verdict: str

    def regex(self) -> str:
        """Matches host and path, joined, of the URLs that the rule fits."""
        host, _, path = self.pattern.partition("/")
        return rf"(?s)(?:[^/]*\.)?{re.escape(host)}/{'.*'.join(map(re.escape, path.split('*')))}"

    def tokens(self) -> list[str]:
        """The tokens that every fitting URL has whole: those with punctuation on either side."""
        return [m[0] for m in _TOKENS.finditer(self.pattern)
                if m.end() < len(self.pattern) and "*" not in self.pattern[max(0, m.start() - 1):m.end() + 1]]


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def token_frequencies(urls: DataFrame, host: str, path: str, rules: Iterable[Rule]) -> dict[str, int]:
    """In how many URLs each token of the rules occurs; as many entries as the rules have tokens."""
    tokens = sorted({token for rule in rules for token in rule.tokens()})
    found = F.array_intersect(F.regexp_extract_all(F.concat(host, path), F.lit(f"({TOKEN})")), F.lit(tokens))
    counts = urls.select(F.explode(found).alias("token")).groupBy("token").count()
    return {row["token"]: row["count"] for row in counts.collect()} if tokens else {}


class RuleIndex:
    """Rules filed under their rarest token; rules without one are tested on every URL."""

    def __init__(self, rules: Iterable[Rule], frequency: dict[str, int]):
        self.filed: dict[str | None, list[tuple[int, re.Pattern, Rule]]] = defaultdict(list)
        for rule in rules:
            rarest = min(rule.tokens(), key=lambda token: (frequency.get(token, 0), token), default=None)
            self.filed[rarest].append((len(rule.pattern), re.compile(rule.regex()), rule))

    def best(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of equally long ones, the first by pattern."""
        url = host + path
        candidates = [rule for token in {None, *_TOKENS.findall(url)} if token in self.filed
                      for rule in self.filed[token]]
        fitting = [(-length, rule.pattern, rule.verdict) for length, regex, rule in candidates if regex.match(url)]
        return Rule(*min(fitting)[1:]) if fitting else None


def judge(urls: DataFrame, url: str, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict`` to each row.

    Null URLs and those without ``://`` have an empty host and path, fit no rule and get the
    ``default`` verdict. Columns that already have one of the four names are replaced.
    """
    rules = list(rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules are more than the {MOST_RULES} that workers are sent")
    host, path = host_and_path(url)
    urls = urls.withColumns({"host": host, "path": path})
    index = RuleIndex(rules, token_frequencies(urls, "host", "path", rules))

    @F.arrow_udf(T.StructType().add("pattern", "string").add("verdict", "string"))
    def best_rule(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            best = [index.best(*pair) for pair in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.StructArray.from_arrays([pa.array([rule and rule.pattern for rule in best], pa.string()),
                                              pa.array([rule.verdict if rule else default for rule in best], pa.string())],
                                             ["pattern", "verdict"])

    return (urls.withColumn("rule", best_rule("host", "path"))
            .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.pattern")}))
