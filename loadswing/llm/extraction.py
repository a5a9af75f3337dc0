"""Extract the main text from web pages using per-host majority voting.

A single page is unreliable evidence: its article may be shorter than adjacent teasers, and a
subscription prompt looks like any other paragraph. However, a host's pages share a few templates.
Each page therefore scores its containers and votes for the path of the best one, and Spark
aggregates statistics per host and path: votes, suspected boilerplate count, link density and
repeated text. These determine the content containers and the boilerplate to exclude from them, and
the result is applied to every page.

The HTML is parsed once, into a scratch table. Voting shuffles only hashes and counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, compress, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.llm.ballots import MENU_LINK_DENSITY, PAGE_FIELDS, read_page
from loadswing.llm.text import apply_text_kernel
from loadswing.operators.joins import lookup
from loadswing.sources.files import materialize

# Boilerplate text must appear in at least this fraction of the articles that have its path, which
# limits the number of such texts per path.
BOILERPLATE_FRACTION = 1 / 16

_PATH_KEY = ["host", "path"]


def extract_main_text(pages: DataFrame, min_votes: int = 3) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and its `container` name for each input row.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed to
    single spaces. A page falls back to its own classification for any path that fewer than
    `min_votes` pages of its host vote on, and for all paths if its `url` has no host.
    `by_consensus` indicates whether the container was selected by the host-level vote. If several
    qualify, they are ranked by vote share, then vote count, then document order.

    Null or empty `html`, and pages that are entirely boilerplate, yield empty text. Duplicate rows
    each vote, but duplicates of an article never cause its own text to count as repeated. Empty
    input gives empty output.
    """
    parsed = materialize(parse_pages(pages), "pages")
    results = materialize(classify_paths_by_vote(parsed, min_votes), "paths")
    enriched = lookup(parsed, _group_results_by_skeleton(parsed, results), ["skeleton"])
    resolved = enriched.withColumn("chosen", F.coalesce("agreed", "best"))
    container = F.get("paths", "chosen")

    def is_excluded(part: Column) -> Column:
        page_path = F.col("paths")[part["at"]]
        result = F.col("results")[part["at"]]
        is_boilerplate_path = F.coalesce(
            result["is_furniture"], page_path["is_suspect"]
        )
        is_boilerplate_text = F.array_contains(result["stock"], part["digest"])
        return (page_path["depth"] > container["depth"]) & (
            is_boilerplate_path | is_boilerplate_text
        )

    container_parts = F.filter("parts", lambda part: part["at"] == F.col("chosen"))
    assemble_udf = F.arrow_udf(_assemble_text_batch, "string")
    return resolved.select(
        "page_id",
        "url",
        assemble_udf(
            "pieces", "blocks", container_parts, F.filter("parts", is_excluded)
        ).alias("text"),
        container["step"].alias("container"),
        F.isnotnull("agreed").alias("by_consensus"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its `host`, `read_page` fields and a `skeleton` hash of host and paths."""

    def parse_batch(batch: pa.Array) -> dict[str, list]:
        records = [read_page(html) for html in batch.to_pylist()]
        return {name: [page[name] for page in records] for name in PAGE_FIELDS}

    fields = apply_text_kernel(
        parse_batch, "html", ", ".join(map(" ".join, PAGE_FIELDS.items()))
    )
    host = F.nullif(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    parsed = pages.select("page_id", "url", host.alias("host"), fields.alias("page"))
    skeleton = F.unhex(
        F.sha2(F.concat("host", F.col("page.paths.path").cast("string")), 256)
    )
    return parsed.select("page_id", "url", "host", "page.*", skeleton.alias("skeleton"))


def classify_paths_by_vote(parsed: DataFrame, min_votes: int) -> DataFrame:
    """Classify each `path` that appears in at least `min_votes` pages of a `host`.

    A path that most of those pages vote for is a content container and gets a `standing` score; a
    host has one container per template. `is_furniture` marks a boilerplate path: one that most
    pages flag as suspect, or that is mostly links and mostly repeated. For mostly repeated paths,
    `stock` lists the digests of the frequent texts.
    """
    pages_with_host = parsed.filter(F.isnotnull("host"))
    page_paths = pages_with_host.select(
        "host", "best", F.posexplode("paths").alias("at", "own")
    )
    vote_counts = page_paths.groupBy("host", "own.path").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("at") == F.col("best")).alias("votes"),
        F.count_if("own.is_suspect").alias("objections"),
    )
    pages, votes = F.col("pages"), F.col("votes")
    path_stats = vote_counts.filter(pages >= min_votes).join(
        _repeats(pages_with_host, min_votes), _PATH_KEY, "left"
    )
    score = F.struct((votes / pages).alias("share"), votes)
    is_boilerplate_path = (2 * F.col("objections") > pages) | F.coalesce(
        "is_linked", F.lit(False)
    )
    return path_stats.select(
        *_PATH_KEY,
        F.when((votes >= min_votes) & (2 * votes > pages), score).alias("standing"),
        is_boilerplate_path.alias("is_furniture"),
        "stock",
    )


def _repeats(pages: DataFrame, min_votes: int) -> DataFrame:
    """Find paths that mostly contain text repeated there by at least `min_votes` distinct articles."""
    parts = pages.select("host", "article", F.explode(F.transform("parts", _with_path)))
    occurrences = parts.select("host", "article", "col.*").distinct()
    text_stats = occurrences.groupBy(*_PATH_KEY, "digest").agg(
        F.count("*").alias("articles"),
        F.sum("size").alias("size"),
        F.sum("linked").alias("linked"),
    )
    text_stats = materialize(text_stats, "texts")
    is_repeated = F.isnotnull("digest") & (F.col("articles") >= max(2, min_votes))
    path_stats = text_stats.groupBy(*_PATH_KEY).agg(
        F.sum("articles").alias("uses"),
        F.sum(F.when(is_repeated, F.col("articles"))).alias("repeats"),
        (F.sum("linked") > MENU_LINK_DENSITY * F.sum("size")).alias("is_linked"),
    )
    repetitive_paths = materialize(path_stats.filter("2 * repeats > uses"), "repeats")
    boilerplate_digest = F.when(
        F.col("articles") >= BOILERPLATE_FRACTION * F.col("uses"), F.col("digest")
    )
    repeated_texts = lookup(
        text_stats.filter(is_repeated), repetitive_paths, _PATH_KEY, "inner"
    )
    return repeated_texts.groupBy(*_PATH_KEY, "is_linked").agg(
        F.collect_list(boilerplate_digest).alias("stock")
    )


def _with_path(part: Column) -> Column:
    path = F.col("paths")[part["at"]]["path"]
    return part.withField("path", path).dropFields("at", "first", "end")


def _group_results_by_skeleton(parsed: DataFrame, results: DataFrame) -> DataFrame:
    """Return each skeleton's `results` in path order and its consensus container index, `agreed`.

    Each page then joins only the results for its own paths, however many paths its host has.
    """
    pages_with_host = parsed.filter(F.isnotnull("host"))
    skeletons = pages_with_host.select("skeleton", "host", "paths.path").distinct()
    paths = skeletons.select(
        "skeleton", "host", F.posexplode("path").alias("at", "path")
    )
    rank = F.when(F.isnotnull("standing"), F.struct("standing", -F.col("at")))
    grouped = (
        lookup(paths, results, _PATH_KEY)
        .groupBy("skeleton")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "is_furniture", "stock"))).alias(
                "results"
            ),
            F.max_by("at", rank).alias("agreed"),
            F.count("is_furniture").alias("decisions"),
        )
    )
    return materialize(grouped.filter("decisions > 0").drop("decisions"), "skeletons")


def _assemble_text_batch(
    pieces: pa.Array, blocks: pa.Array, taken: pa.Array, cut: pa.Array
) -> pa.Array:
    columns = (column.to_pylist() for column in (pieces, blocks, taken, cut))
    return pa.array(map(_assemble_text, *columns), pa.string())


def _assemble_text(
    pieces: list[str], blocks: list[int], taken: list[dict], cut: list[dict]
) -> str:
    """Concatenate the pieces covered by a range in `taken` and by no range in `cut`."""
    included = _count_coverage(taken, len(pieces))
    excluded = _count_coverage(cut, len(pieces))
    selected = compress(
        zip(blocks, pieces), (inc and not exc for inc, exc in zip(included, excluded))
    )
    lines = ([text for _, text in line] for _, line in groupby(selected, itemgetter(0)))
    normalized = (
        " ".join("".join(line).split()) if line[1:] else line[0].strip()
        for line in lines
    )
    return "\n".join(filter(None, normalized))


def _count_coverage(parts: Sequence[dict], pieces: int) -> list[int]:
    deltas = [0] * (pieces + 1)
    for part in parts:
        deltas[part["first"]] += 1
        deltas[part["end"]] -= 1
    return list(accumulate(deltas))
