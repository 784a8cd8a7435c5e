"""URL filtering with pattern rules found through an index of their rarest literal token.

A rule names a host, which covers its subdomains, and the beginning of a
path, in which ``*`` stands for any characters.  Every rule is filed under
that of its literal tokens which occurs in the fewest URLs, so a URL's own
tokens fetch the few rules that can apply and only those run their regular
expressions.  Of the rules that fit, the longest wins, and between equally
long ones the first in alphabetical order.

A URL without ``://`` and a null URL have an empty host and path and fit no
rule.  URLs that no rule fits are allowed.  Repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"
#: Most rules that one filter holds; the index of so many takes about a gigabyte on every worker.
MOST_RULES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) for a host with its subdomains and a path pattern."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.path.startswith("/"):
            raise ValueError(f"not a rule: {self}")

    @property
    def text(self) -> str:
        return self.host + self.path

    def expression(self) -> str:
        return r"(?:[^/]*\.)?" + re.escape(self.host) + ".*".join(map(re.escape, self.path.split("*")))

    def tokens(self) -> list[str]:
        """Tokens that are whole tokens of every URL the rule fits.

        The last token of a path may go on in a URL, and so may those beside a ``*``.
        """
        whole = re.findall(TOKEN, self.host)
        for i, part in enumerate(self.path.lower().split("*")):
            whole += re.findall(f"(?<![a-z0-9]){TOKEN}(?=[^a-z0-9])", part if i == 0 else " " + part)[i > 0:]
        return whole


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(urls: DataFrame, column: str, tokens: Iterable[str]) -> dict[str, int]:
    """In how many rows of ``urls`` each of ``tokens`` occurs."""
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted(set(tokens))], "token string")
    found = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(column), F.lit(TOKEN), 0)))
                        .alias("token"))
    # a token of every URL is counted where it is read, before any row moves
    return {r.token: r["count"] for r in found.groupBy("token").count().join(wanted, "token", "left_semi").collect()}


def rule_index(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token, each list with the longest rules first."""
    index: dict[str, list[Rule]] = {}
    for rule in sorted(set(rules), key=lambda r: (-len(r.text), r.text, r.verdict)):
        token = min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(token, []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` (else null) and the ``verdict``.

    Columns of these names are replaced.
    """
    rules = list(rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; a filter holds {MOST_RULES} at most")
    index = rule_index(rules, token_counts(pages, url, (t for r in rules for t in r.tokens())))
    shared = pages.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        compiled: dict[Rule, re.Pattern] = {}
        out = []
        for host, path in zip(hosts, paths):
            best = None
            for token in {"", *re.findall(TOKEN, f"{host}{path}".lower())}:
                for rule in shared.value.get(token, ()):
                    rank = (-len(rule.text), rule.text, rule.verdict)
                    if best is not None and rank >= best[0]:
                        break
                    if rule not in compiled:
                        compiled[rule] = re.compile(rule.expression(), re.DOTALL)
                    if compiled[rule].match(host + path):
                        best = rank, rule
                        break
            out.append((best[1].text, best[1].verdict) if best else (None, "allow"))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = judged.drop("rule", "verdict").withColumn("__judged", decide("host", "path"))
    return judged.withColumns({"rule": F.col("__judged.rule"), "verdict": F.col("__judged.verdict")}).drop("__judged")
