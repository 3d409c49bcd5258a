"""Labels of pages from the judged pages of their template."""

from lakeload.plans.page_jobs import url_labels


def test_pages_take_the_label_of_most_judged_pages_like_them(spark, tmp_path):
    pages = [
        (1, "https://A.com/item/12?x=1", 1),
        (2, "HTTP://a.com/item/7#top", 0),
        (3, "http://a.com/item/7", 1),
        (4, "http://a.com/item/99", None),
        (5, "http://a.com/Item/99", None),
        (6, "http://a.com/item/99/", 5),
        (7, "http://a.com?q", 0),
        (8, "http://a.com/", None),
        (9, "a.com/item/1", 1),
        (10, None, None),
        (11, "http:///item/1", None),
    ]
    spark.createDataFrame(pages, "page_id long, url string, allowed int").write.parquet(f"{tmp_path}/page_labels.parquet")
    found = {r.page_id: tuple(r)[1:] for r in url_labels(spark, str(tmp_path)).collect()}
    assert found == {
        **{k: ("a.com/item/#", 2, 1, label) for k, label in ((1, 1), (2, 0), (3, 1), (4, 1))},
        5: ("a.com/Item/#", 0, 0, None),
        6: ("a.com/item/#/", 0, 0, None),
        7: ("a.com/", 0, 1, 0),
        8: ("a.com/", 0, 1, 0),
        9: (None, 0, 0, 1),
        10: (None, 0, 0, None),
        11: (None, 0, 0, None),
    }
