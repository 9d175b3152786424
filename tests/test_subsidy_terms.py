"""Subsidy terms in free text; the texts are made up for the test."""

from datetime import datetime

from kohyo.operators.reshape import ReviewBuild
from kohyo.sources.cells import cells_by_year

TEXTS = {
    "補助上限額:1,000万円": (None, None, "1,000万円", None),
    "上限額:2,500千円、補助率:1/2": (None, "1/2", "2,500千円", None),
    "補助対象:地方公共団体、民間団体 補助率：50%": ("地方公共団体、民間団体", "50%", None, None),
    "補助率：2/3、補助上限:500万円": (None, "2/3", "500万円", None),
    "民間団体、定額,1,200万円": ("民間団体", "定額", "1,200万円", None),
    "補助率:1/3、https://example.org/a?b=1": (None, "1/3", None, "https://example.org/a?b=1"),
    "定額": (None, "定額", None, None),
}


def test_amounts_and_lists_stay_whole(spark):
    cells = [(2020, "review_2020.xlsx", "レビューシート", row, position, header, value, datetime(2021, 1, 5))
             for row, text in enumerate(TEXTS, 1) for position, header, value in ((1, "事業名", f"事業{row}"), (2, "補助率等", text))]
    df = spark.createDataFrame(cells, "review_year int, file string, sheet string, row bigint, position int, header string, value string, modified_at timestamp")
    empty = lambda schema: spark.createDataFrame([], schema)
    build = ReviewBuild(cells_by_year(df, empty("file_name string, review_year int, amount_unit string")), [],
                        empty("ministry_order int, ministry string"), empty("alias string, ministry string"), tables=["subsidy_terms"])
    found = {r.project_id: (r.target, r.rate, r.cap, r.url) for r in build.subsidy_terms().collect()}
    assert found == dict(enumerate(TEXTS.values(), 1))
