"""Pages taken in over several runs equal one run over all of them."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import pages as pg
from marquee.plans import batch
from marquee.sources.tables import read_table

from .helpers import norm, rows_of

COLUMNS = ["page", "pos", "fetched_at", "id", "title", "description"]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_growing_pages(spark, data_root, tmp_path, name):
    pages = read_table(spark, f"{data_root}/{name}", "discover_pages")
    newest = {}
    for r in pages.collect():
        if r["page"] not in newest or r["fetched_at"] > newest[r["page"]]["fetched_at"]:
            newest[r["page"]] = r
    expected = sorted(((p, pos, norm(r["fetched_at"]), m["id"], m["title"], None if m["title"] is None or m["overview"] is None else f"{m['title']} - {m['overview']}")
                       for p, r in newest.items() for pos, m in enumerate(r["movies"] or []) if m is not None), key=repr)
    rows = batch.ingest_pages(spark, f"{data_root}/{name}")
    assert rows.columns[:4] == COLUMNS[:4] and rows_of(rows, COLUMNS) == expected
    store, last = str(tmp_path / "store"), max(newest)
    assert pg.resume_point(spark, store) == 0
    half = pages.where(F.col("page") <= last // 2)
    earlier = pages.groupBy("page").agg(F.min("fetched_at").alias("fetched_at"))
    for part in (half.join(earlier, ["page", "fetched_at"], "left_semi"), half, pages, pages):
        pg.ingest_pages(part, store)
    assert pg.resume_point(spark, store) == last
    assert rows_of(pg.ingested_movies(spark, store), COLUMNS) == expected


def test_a_failed_run_is_repeated(spark, odd_dir, tmp_path):
    """The list of fetches is written last; here it is missing after the first attempt."""
    pages, store = read_table(spark, odd_dir, "discover_pages"), str(tmp_path / "store")
    pg.ingest_pages(pages.where("page <= 3"), store)
    pg.pages_to_movies(pg.newest_fetches(pages)).write.parquet(f"{store}/movie/run=1")
    assert pg.resume_point(spark, store) == 3
    pg.ingest_pages(pages, store)
    assert rows_of(pg.ingested_movies(spark, store), COLUMNS) == rows_of(batch.ingest_pages(spark, odd_dir), COLUMNS)
