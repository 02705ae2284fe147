"""Hand-built logs with one user per rule of the pair builder.

All rows are made up for the tests.  Item ``n`` is the text of
``180400000000000 + n`` and its URL is ``https://example.com/a/<item>.html``.
Clicks come from a detail page unless another referrer is given.
"""

from __future__ import annotations

from collections import Counter

from prefpairs.plans.logs import Logs

DAY = "20240306"
DETAIL_REFERRER = "https://example.com/from"


def item(n: int) -> str:
    return str(180400000000000 + n)


def url(n: int) -> str:
    return f"https://example.com/a/{item(n)}.html"


def _detail(uid, group, ts, items, slots=None):
    slots = slots or list(range(1, len(items) + 1))
    return [(ts, item(i), uid, group, s, DAY) for i, s in zip(items, slots)]


def golden_logs(spark) -> tuple[Logs, object]:
    detail = []
    detail += _detail("a", 1, 100, list(range(1, 13)))
    detail += _detail("b", 1, 100, [1, 2])
    detail += _detail("c", 1, 100, [1, 2]) + _detail("c", 2, 200, [1, 3]) + _detail("c", 3, 300, [1, 4])
    detail += _detail("f", 1, 100, [1, 2])
    detail += _detail("g", 1, 100, [1, 2, 3])
    detail += _detail("h", 1, 100, [1, 2]) + _detail("h", 2, 200, [3, 1, 4])
    detail += [(100, item(1), "i", 1, 1, DAY), (500, item(2), "i", 1, 2, DAY), (500, item(2), "i", 1, 2, DAY)]

    pages = [1, 2, -1, -1, -2, 0, 0]
    web = [(100, "d", "news", pages[s - 1], item(s), 1, s, DAY) for s in range(1, 8)]
    app = [(100, "e", "", 1, item(1), 1, 1, DAY), (100, "e", "", 1, item(2), 1, 2, DAY)]

    clicks = [
        (110, "a", DETAIL_REFERRER, url(8), DAY),
        (100, "b", DETAIL_REFERRER, url(1), DAY),
        (150, "c", DETAIL_REFERRER, url(1), DAY), (250, "c", DETAIL_REFERRER, url(1), DAY),
        (110, "d", "news", url(2), DAY), (110, "d", "news", url(4), DAY), (110, "d", "news", url(6), DAY),
        (110, "e", "", url(1), DAY), (110, "e", "null", url(2), DAY),
        (110, "f", DETAIL_REFERRER, url(1), DAY),
        (110, "g", DETAIL_REFERRER, url(1), DAY), (110, "g", DETAIL_REFERRER, url(2), DAY),
        (110, "h", DETAIL_REFERRER, url(1), DAY), (210, "h", DETAIL_REFERRER, url(3), DAY),
        (110, "i", DETAIL_REFERRER, url(1), DAY),
    ]
    feed_schema = "show_ts bigint, uid string, channel string, page int, item string, group_id int, slot int, dt string"
    logs = Logs(
        spark.createDataFrame(clicks, "click_ts bigint, uid string, referrer string, url string, dt string"),
        spark.createDataFrame(detail, "show_ts bigint, item string, uid string, group_id int, slot int, dt string"),
        spark.createDataFrame(web, feed_schema),
        spark.createDataFrame(app, feed_schema),
    )
    blacklist = spark.createDataFrame([("f",)], "uid string")
    return logs, blacklist


def p(uid, pos, neg, ts):
    return (uid, item(pos), item(neg), ts)


RAW_PAIRS = Counter(
    [p("a", 8, n, 100) for n in (2, 3, 4, 5, 6, 7, 9, 10)]
    + [p("c", 1, 3, 200)]
    + [p("d", 2, 1, 100), p("d", 4, 3, 100)]
    + [p("e", 2, 1, 100)]
    + [p("g", 1, 2, 100), p("g", 1, 3, 100), p("g", 2, 1, 100), p("g", 2, 3, 100)]
    + [p("h", 1, 2, 100), p("h", 3, 1, 200), p("h", 3, 4, 200)]
    + [p("i", 1, 2, 500), p("i", 1, 2, 500)]
)

CLEAN_PAIRS = RAW_PAIRS - Counter([p("g", 1, 2, 100), p("g", 2, 1, 100), p("h", 3, 1, 200)])
