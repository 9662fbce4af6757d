"""The rating files in their original delimited form reach the feed."""

import os
import tempfile

from marquee.operators import feed as fd
from marquee.sources import delimited


def test_delimited_files_to_feed(spark):
    d = tempfile.mkdtemp(prefix="marquee-files-")
    flags_action_comedy = "|".join(["0", "1", "0", "0", "0", "1"] + ["0"] * 13)
    flags_noir_scifi = "|".join(["0"] * 10 + ["1"] + ["0"] * 4 + ["1"] + ["0"] * 3)
    # Invented film list, written in Latin-1 as the original files are.
    items = [f"1|Café Nuit (1995)|1995-1-5||http://example.org/1|{flags_action_comedy}",
             f"2|Old Town (1971)|4-Feb-1971||http://example.org/2|{flags_noir_scifi}",
             "3|Untitled||||" + "|".join(["0"] * 19)]
    with open(os.path.join(d, "u.item"), "w", encoding="latin-1") as f:
        f.write("\n".join(items) + "\n")
    with open(os.path.join(d, "u.user"), "w") as f:
        f.write("1|30|F|writer|01234\n2|45|M|engineer|A1B2C\n")
    with open(os.path.join(d, "u.data"), "w") as f:
        f.write("1\t1\t5\t880000001\n2\t1\t3\t880000002\n1\t2\t4\t880000003\n2\t3\t1\t880000004\n"
                "9\t1\t2\t880000005\n1\t9\t2\t880000006\n")
    ratings = delimited.read_ratings(spark, os.path.join(d, "u.data"))
    items_df = delimited.read_items(spark, os.path.join(d, "u.item"))
    users = delimited.read_users(spark, os.path.join(d, "u.user"))
    assert items_df.where("movieId = 1").first()["title"] == "Café Nuit (1995)"
    genres = {r["movieId"]: r["genres"] for r in
              items_df.selectExpr("movieId").join(
                  __import__("marquee.operators.ratings", fromlist=["x"]).genres_from_flags(items_df), "movieId").collect()}
    assert genres == {1: ["Action", "Comedy"], 2: ["Film-Noir", "Sci-Fi"], 3: []}
    env = fd.build_feed(ratings, items_df, users).collect()
    assert len(env) == 4
    assert {e["user"]["zipcode"] for e in env if e["user"]["userId"] == "1"} == {"01234"}
    films, rejected = fd.publish_rating_feed(ratings, items_df, users)
    got = {r["id"]: r for r in films.collect()}
    assert set(got) == {1, 2}
    assert [x["author"] for x in got[1]["reviews"]] == ["1", "2"] and got[1]["genre_ids"] == [1, 5]
    assert {r["reason"]: r["count"] for r in rejected.collect()} == {"missing_date": 1}
