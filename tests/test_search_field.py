from marquee.operators.search import search_field


def test_search_field_modes(spark):
    # Invented documents for the test.
    df = spark.createDataFrame([(1, "Alpha", "A quiet Night."), (2, "alpha", "Loud day"), (3, None, None)],
                               "id int, title string, overview string")
    assert [r.id for r in search_field(df, "title", "Alpha").collect()] == [1]
    assert sorted(r.id for r in search_field(df, "overview", "night, DAY!", mode="text").collect()) == [1, 2]
