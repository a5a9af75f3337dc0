"""URL filtering against large rule lists, using only Spark SQL functions.

A rule is a regex plus the literal tokens that any match must contain. Each rule is indexed by
whichever of its tokens is rarest among the URLs. A URL's tokens are then used to look up a few
candidate rules, and only their regexes are evaluated. A rule that can match inside a token, such as
plain `casino`, is indexed by its rarest fragment (a short character n-gram) instead.

Rules are DataFrames created by `build_site_rules` and `build_pattern_rules`, combined with `union`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadswing.llm.frames import join_lookup, unpack_row, pack_row
from loadswing.llm.text import lower_ascii
from loadswing.operators.joins import lookup
from loadswing.sources.files import checkpoint, materialize

# Patterns for content usually excluded from a training corpus: gambling, pornography, drug and link
# spam, advertising, account pages and binaries.
UNWANTED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "||adult^",
    "^porn^",
    "^xxx^",
    "^cheap^*^pills^",
    "^viagra^",
    "||spam^",
    "||ads^",
    "^adserver^",
    "/wp-login.php^",
    "/cart/",
    "/checkout/",
    ".exe|",
    ".apk|",
)

MAX_INLINED_RULES = 64

_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_OR_SUBDOMAIN_REGEX = r"^(?:[^/?]*\.)?"
_TOKEN_BOUNDARY_REGEX = r"(?:(?<![a-z0-9])|(?![a-z0-9]))"
_TOKEN_SEPARATOR_REGEX = "[^a-z0-9]+"
# Distinguishes fragments from whole tokens, which share the same index.
_FRAGMENT_PREFIX = "*"
_MAX_FRAGMENT_LENGTH = 4
_DECISION_COLUMNS = ("rule", "rule_kind", "verdict")


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from `host`, `path` and `verdict` that take precedence over all pattern rules.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the URL's
    path. A null path is treated as empty, and rows without a host are ignored.
    """
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN_REGEX),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    literal = F.concat(host, F.lit("^"), path, F.lit("*"))
    return _build_rules(
        sites.filter(host != ""), F.concat(host, path), regex, literal, "site"
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from `pattern` and `verdict`, ignoring null and empty patterns.

    Patterns are matched against the host, path and query, ignoring ASCII case. `*` matches any text
    and `^` matches an alphanumeric token boundary. A leading `||` anchors the pattern to the start
    of a host label, and a trailing `|` anchors it to the end of the address.
    """
    pattern = lower_ascii(F.col("pattern"))
    body = _escape_regex(F.regexp_replace(pattern, r"^\|\||\|\z", ""))
    for metachar, replacement in ((r"\*", ".*"), (r"\^", _TOKEN_BOUNDARY_REGEX)):
        body = F.replace(body, F.lit(metachar), F.lit(replacement))
    regex = F.concat(
        F.lit("(?is)"),
        F.when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN_REGEX).otherwise(""),
        body,
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )
    literal = F.concat(F.lit("*"), pattern, F.lit("*"))
    return _build_rules(
        patterns.filter(pattern != ""), F.col("pattern"), regex, literal, "pattern"
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    inlined_rules: int = MAX_INLINED_RULES,
) -> DataFrame:
    """Add the `host` and `path` of `url`, the best matching `rule`, its `rule_kind` and `verdict`.

    Among matching rules of the same kind, the longest takes precedence, then `block` over `allow`.
    If none match, `rule` is null and the verdict is `default_verdict`. A URL that is null or lacks
    `://` has an empty host and path. Duplicate rows are preserved. Empty input yields empty output.

    With at most `inlined_rules` rules, the index is inlined in the query plan and applied without a
    shuffle. Otherwise, each distinct address is evaluated once via a join. Results are identical.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_REGEX, group) for group in (1, 2, 3)
    )
    address = F.concat(lower_ascii(host), path, query)
    parsed_df = pages.withColumns({"host": lower_ascii(host), "path": path})
    addresses = pages.select(address.alias("address"))

    rules = checkpoint(rules)
    fragments = F.filter("tokens", lambda token: token.startswith(_FRAGMENT_PREFIX))
    num_rules, fragment_sizes = rules.agg(
        F.count("*"), F.collect_set(F.length(F.get(fragments, 0)) - 1)
    ).first()
    if num_rules <= inlined_rules:
        index = index_rules(rules, _explode_url_tokens(addresses, fragment_sizes))
        result_df = _apply_inlined_rules(
            parsed_df, address, index.orderBy(_rule_priority().desc()).collect()
        )
    else:
        tokens = _explode_url_tokens(
            materialize(addresses.distinct(), "addresses"), fragment_sizes
        )
        index = materialize(index_rules(rules, tokens), "rule-index")
        matches = lookup(tokens, index, ["token"], "inner").filter(
            F.regexp_like("address", "regex")
        )
        best_matches = matches.groupBy("address").agg(
            F.max(_rule_priority()).alias("best")
        )
        verdicts = best_matches.select(
            "address", *(f"best.{name}" for name in _DECISION_COLUMNS)
        )
        result_df = join_lookup(
            parsed_df, materialize(verdicts, "verdicts"), address=address
        )
    return result_df.withColumn(
        "verdict", F.coalesce("verdict", F.lit(default_verdict))
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its `token` that occurs in the fewest URLs, taking the longest on ties."""
    rule_tokens = rules.withColumn("token", F.explode("tokens")).drop("tokens")
    matched_tokens = lookup(
        url_tokens, rule_tokens.select("token").distinct(), ["token"], "semi"
    )
    token_counts = materialize(matched_tokens.groupBy("token").count(), "token-counts")
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    by_rule = lookup(rule_tokens, token_counts, ["token"]).groupBy(
        *_DECISION_COLUMNS, "regex"
    )
    return by_rule.agg(F.min(sort_key)["token"].alias("token"))


def _explode_url_tokens(
    addresses: DataFrame, fragment_sizes: Sequence[int]
) -> DataFrame:
    """Explode each address into one row per distinct `token` or fragment of the given sizes."""
    lowercased = lower_ascii("address")
    fragment_regexes = (F.lit(f"(?s)(?=(.{{{size}}}))") for size in fragment_sizes)
    fragments = (
        _add_fragment_prefix(F.regexp_extract_all(lowercased, regex, 1))
        for regex in fragment_regexes
    )
    tokens = F.array_distinct(
        F.concat(F.split(lowercased, _TOKEN_SEPARATOR_REGEX), *fragments)
    )
    return addresses.withColumn("token", F.explode(tokens))


def _apply_inlined_rules(
    pages: DataFrame, address: Column, index: Sequence[Row]
) -> DataFrame:
    """Apply the first rule in `index` whose token and regex both match, checking the token first."""

    def match_rule(rule: Row) -> Column:
        if rule.token.startswith(_FRAGMENT_PREFIX):
            is_candidate = F.col("lowered").contains(rule.token[1:])
        else:
            is_candidate = F.array_contains("tokens", rule.token)
        fields = F.struct(
            *(F.lit(rule[name]).alias(name) for name in _DECISION_COLUMNS)
        )
        return F.when(is_candidate & F.col("address").rlike(rule.regex), fields)

    no_match = F.struct(
        *(F.lit(None).cast("string").alias(name) for name in _DECISION_COLUMNS)
    )
    result_df = (
        pages.select(pack_row(pages), address.alias("address"))
        .withColumn("lowered", lower_ascii("address"))
        .withColumn("tokens", F.split("lowered", _TOKEN_SEPARATOR_REGEX))
        .withColumn("best", F.coalesce(*map(match_rule, index), no_match))
    )
    return unpack_row(result_df.select("_row", "best.*"), pages, _DECISION_COLUMNS)


def _rule_priority() -> Column:
    return F.struct(
        (F.col("rule_kind") == "site").alias("is_site"),
        F.length("rule").alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        *_DECISION_COLUMNS,
    )


def _build_rules(
    df: DataFrame, name: Column, regex: Column, literal: Column, kind: str
) -> DataFrame:
    """Build a rules DataFrame, extracting candidate index tokens from `literal`.

    An alphanumeric run next to a `*` may be part of a longer URL token, so it is not a whole token.
    A rule with no whole tokens falls back to the longest fragments of its literal text. A rule with
    no literal text, such as `*`, uses the empty fragment, which matches every URL.
    """
    literal = lower_ascii(literal)
    whole_tokens = F.regexp_extract_all(
        literal, F.lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"), 0
    )
    fragments = (
        _add_fragment_prefix(
            F.regexp_extract_all(literal, F.lit(f"(?=([^*^|]{{{size}}}))"), 1)
        )
        for size in reversed(range(_MAX_FRAGMENT_LENGTH + 1))
    )
    tokens = F.coalesce(
        *(
            F.when(F.size(candidates) > 0, candidates)
            for candidates in (whole_tokens, *fragments)
        )
    )
    return df.filter(F.isnotnull("verdict")).select(
        name.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        "verdict",
        regex.alias("regex"),
        F.array_distinct(tokens).alias("tokens"),
    )


def _add_fragment_prefix(fragments: Column) -> Column:
    return F.transform(
        fragments, lambda fragment: F.concat(F.lit(_FRAGMENT_PREFIX), fragment)
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"(\p{Punct})", r"\\$1")
