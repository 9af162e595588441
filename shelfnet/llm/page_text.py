"""Main text of web pages by the style tree of their site.

The pages of a host are merged into one tree of places. Entropy says how
important a place is: places whose layout and text differ from page to page
hold content, places that look and read the same everywhere are furniture.
Branches of low importance are removed from every page, as are branches that
the markup itself names as menus, adverts, comments and the like.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.llm.html_tree import Block, read_page
from shelfnet.session import written
from shelfnet.sources.tables import table_path

FEATURES_SCHEMA = "host string, content binary, features array<struct<place: long, above: long, kind: string, feature: long>>"
#: How fast a branch's own layout outweighs what lies below it.
ATTENUATION = 0.9
#: Chance that one more page looks or reads the same although the place holds content.
COINCIDENCE = 0.25


def host_of(url: Column) -> Column:
    """Host of an address in lower case; an empty string if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _features(pages: DataFrame) -> DataFrame:
    """On how many pages each place has a layout ("tags") or a text ("text"); pages of a host with the same text count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, features, offsets = [], [], [0]
            for html in batch.column("html"):
                blocks, tree = read_page(html.as_py() or "")
                contents.append(blake2b(" ".join(main_blocks(blocks, set())).encode("utf-8", "replace"), digest_size=16).digest())
                seen = {(place, above, "tags", crc32(tags.encode())) for place, (above, tags) in tree.items()}
                seen |= {(b.places[-1], tree[b.places[-1]][0], "text", crc32(b.text.encode())) for b in blocks if not b.side}
                features += sorted(seen)
                offsets.append(len(features))
            if contents:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64())
                rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*features), kinds)], ["place", "above", "kind", "feature"])
                columns = [batch.column("host"), pa.array(contents, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)]
                yield pa.RecordBatch.from_arrays(columns, ["host", "content", "features"])

    # The least of the copies' lists stands for all, whatever order they come in.
    contents = pages.select("host", "html").mapInArrow(run, FEATURES_SCHEMA).groupBy("host", "content").agg(F.min("features").alias("features"))
    return contents.select("host", F.inline("features")).groupBy("host", "place", "above", "kind", "feature").agg(F.count("*").alias("n"))


def shared_places(pages: DataFrame, least: float) -> DataFrame:
    """One row a place that enough pages share to judge it; ``rare`` counts the other places right below it.

    Places below a rare one are rare as well, and need no row either.
    """
    n, tags = F.col("n"), F.col("kind") == "tags"
    places = _features(pages).groupBy("host", "place", "above").agg(
        F.sum(F.when(tags, n)).alias("pages"), F.sum(F.when(tags, n * F.log(n))).alias("n_log_n"),
        F.count(F.when(~tags, n)).alias("texts"), F.sum(F.when(~tags, F.log(n))).alias("log_n"),
    )
    rare = F.pow(F.lit(COINCIDENCE), F.col("pages") - 1) >= least
    own = F.when(~rare, F.struct("above", "pages", "n_log_n", "texts", "log_n")).alias("own")
    folded = places.select("host", F.when(rare, F.col("above")).otherwise(F.col("place")).alias("place"), own, rare.cast("int").alias("rare"))
    folded = folded.groupBy("host", "place").agg(F.max("own").alias("own"), F.sum("rare").alias("rare"))
    return folded.filter("own is not null").select("host", "place", "own.*", "rare")


def unimportant_places(pages: DataFrame, least: float) -> DataFrame:
    """Rows (host, places): topmost branches of each site's tree with an importance below ``least``.

    Pages with the same text count as one, so an article that was captured
    many times doesn't look like furniture. With m pages, a layout that p of them share adds -p/m * log_m(p/m) to a
    place's importance, and a text found on k pages makes its place less
    important by log_m(k), averaged over its texts. A branch combines its own
    importance with that of the branches below it.

    The fewer pages have a place, the more likely they are the same by
    coincidence. This chance adds to the place's importance, and where it alone
    reaches ``least`` the place counts as important. By default, what is the
    same on three different pages is furniture.
    """

    def weighed(importance: float, pages: int) -> float:
        return importance + (1 - importance) * COINCIDENCE ** (pages - 1)

    def site(rows: pd.DataFrame) -> pd.DataFrame:
        layout: dict[int, float] = {}
        text: dict[int, float] = {}
        below: dict[int, list[int]] = {}
        rare = dict(zip(rows["place"], rows["rare"]))
        for r in rows.itertuples():
            below.setdefault(r.above, []).append(r.place)
            layout[r.place] = weighed(1 - r.n_log_n / r.pages / math.log(r.pages), r.pages)
            if r.texts:
                text[r.place] = weighed(1 - min(1.0, r.log_n / r.texts / math.log(r.pages)), r.pages)
        importance: dict[int, float] = {}
        for place in sorted(layout, reverse=True):  # deeper places have larger keys
            children = [importance[c] for c in below.get(place, ())]
            weight = ATTENUATION ** (len(children) + rare[place])
            highest = 1.0 if rare[place] else max(children, default=layout[place])
            branch = (1 - weight) * layout[place] + weight * highest
            importance[place] = max(branch, text.get(place, 0.0))
        low = {place for place, value in importance.items() if value < least}
        above = dict(zip(rows["place"], rows["above"]))
        top = [place for place in sorted(low) if above[place] not in low]
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "places": [top]}).iloc[: len(top)]

    return shared_places(pages, least).groupBy("host").applyInPandas(site, "host string, places array<long>")


def main_blocks(blocks: list[Block], removed: set[int]) -> list[str]:
    """Texts of the blocks outside removed branches; only those of the marked main part if it has most of the text.

    A marked part with less text is a teaser beside an article without a
    mark. Nothing is removed from what the page marks as its article.
    """
    left = [b for b in blocks if not b.side and (b.article or removed.isdisjoint(b.places))]
    marked = [b for b in left if b.main]
    if 2 * sum(len(b.text) for b in marked) >= sum(len(b.text) for b in left):
        left = marked
    return [b.text for b in left]


def page_texts(spark: SparkSession, pages: DataFrame, least: float = 0.1) -> DataFrame:
    """One row a page: page_id, url, text, n_chars.

    ``text`` joins the blocks of the main text by blanks, with character
    references decoded and white space folded; it is empty for null or empty
    html. Pages without a usable address form one site. A page that is the only
    one of its site keeps all text that its markup doesn't name as side matter.
    """
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    removed = written(spark, unimportant_places(rows, least), "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, places in zip(batch.column("html"), batch.column("places").to_pylist()):
                texts.append(" ".join(main_blocks(read_page(html.as_py() or "")[0], set(places or ()))))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return rows.join(removed, "host", "left").select("page_id", "url", "html", "places").mapInArrow(run, schema)


def landed_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all landed pages."""
    return page_texts(spark, spark.read.parquet(table_path(folder, "pages")))
