"""Small synthetic input tables with every kind of dirty data that the input contracts allow."""

import math
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.rows import HEADER_LINE, make_period_label, month

REGULAR_INDUSTRIES = [
    "37通信業",
    "39情報サービス業",
    "4６航空運輸業",
    "71学術",
    "サービス産業計",
    "Ｇ情報通信業",
    "合計",
    "その他",
]
EDGE_CASE_INDUSTRIES = [
    *(
        None,
        "",
        " ",
        "計",
        "3",
        "4",
        "04畜産",
        "37",
        "371固定電気通信業",
        "4a",
        "46航空運輸業",
        "３７通信業",
        " 37通信業",
    ),
    *(
        "0",
        "99分類不能",
        "9:",
        ":9",
        "/",
        "37 通信業",
        "39情報ｻｰﾋﾞｽ業",
        "39情報サービス",
        "39情報サーピス業",
        "37通信うち固定",
    ),
    *(
        "82aうち社会教育，職業・教育支援施設",
        "82bうち学習塾，教養・技能教授業",
        "82cうち他",
        "82教育",
        "XXその他",
        "𠮷𠮷その他",
    ),
    *(
        "G情報通信業",
        "Ｇ　情報通信業",
        "g情報通信業",
        "Ｈ運輸業",
        "H",
        "Ｈ運輸業，郵便業",
        "Ｚ他",
        "𠮷野",
        "その他 ",
        '75"宿",泊',
    ),
]
EDGE_CASE_PERIODS = [
    *(
        None,
        "",
        "p",
        "  p",
        "年月",
        "年1月",
        "21年4月",
        "2021年16月",
        "2021年0月",
        "2021年04月",
        "2021年４月",
        "2021年 4月",
    ),
    *(
        "2021年4月 p",
        "2021年4月p",
        "2021年4月  p  p",
        "2021年4月   p",
        "2021年4月 ",
        "2021年4月分",
        "2021年4月分p",
        "2021年𠮷月",
    ),
    *(
        "1899年12月",
        "1900年1月",
        "2099年12月",
        "2100年1月",
        "2021年4月2021年10月",
        "2021年年月",
        "2021年123月",
        "２０２１年４月",
    ),
    *(
        "2021年4～6月  p",
        "2021年2～4月",
        "2021年04～06月",
        "2021年度  p",
        "2021年 ",
        "2021年4月  P",
        "2021年  p4月  p",
    ),
]
EDGE_CASE_UNITS = [
    None,
    "",
    "千円",
    "100万円",
    "１００万円",
    " 百万円",
    "円",
    "千人",
    "件",
]
EDGE_CASE_NUMBERS = ["(12)", " 5", "５", "1,000", "1e3", "-0.50", "007", "1.", ".5"]
EDGE_CASE_VALUE_TEXTS = [None, "", " ", "-", "x", "Ｘ", "…", "***", *EDGE_CASE_NUMBERS]
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        "\r",
        ",,,,,,,",
        '"","","","","","","",""',
        ",,,,,,",
        ",,,,,,,,",
        '"',
        '""',
        '"a"b,,,,,,,',
    ),
    *(
        'a"b,,,,,,,',
        '"""",",",""",""",a\rb, ,2022年1月,\t,"1"',
        ',,,,,,,"1',
        ',,,,,,,1"',
        ",,,,,,,1 ",
        '"a" ,,,,,,,',
    ),
    *(
        "\\,$1,#,\0,,,,-1.5",
        ",,37通信業,,,2022年1月\u2028,,2",
        "\ufeff001,,37通信業,01,,2022年1月,,3",
        HEADER_LINE,
    ),
]
DISTRICTS = ["00000", "c00", "c03", "ring0", "self", "lost", "unlisted"]
_START = datetime(2019, 1, 1, tzinfo=UTC)


def _generate_statements(rng: Random) -> list[dict]:
    rows = []

    def add_row(month_index: int, delay_days: int, **fields) -> None:
        hours = rng.choice([0, 15, 17]) + 24 * (
            (month(month_index) - month(0)).days + delay_days
        )
        loaded_at = _START + timedelta(hours=hours, microseconds=rng.choice([0, 0, -1]))
        rows.append(
            {
                "loaded_at": loaded_at,
                "item": rng.choice(["売上高", "売上高", "", None]),
                **fields,
            }
        )

    for tab_code, area_codes in {
        "001": DISTRICTS,
        "002": DISTRICTS[:3],
        "0010001": DISTRICTS[:1],
    }.items():
        for area_code in area_codes:
            base_fields = {
                "tab_code": tab_code,
                "area_code": area_code,
                "area": rng.choice(["北区", "ｷﾀ", "𠮷", None]),
            }
            base_fields["unit"] = "人" if tab_code == "002" else "百万円"
            for industry in REGULAR_INDUSTRIES:
                series_fields = base_fields | {"industry": industry}
                scale = rng.choice([8, 900, 200_000])
                is_clean = area_code in DISTRICTS[:2] or rng.random() < 0.3
                for month_index in range(0 if is_clean else rng.randrange(14), 51):
                    value = float(
                        round(
                            scale
                            * (
                                1.5
                                + math.sin(month_index * math.pi / 6) / 3
                                + rng.random() / 5
                            )
                        )
                    )
                    if rng.random() < 0.4:
                        add_row(
                            month_index,
                            40,
                            **series_fields,
                            period_label=make_period_label(month_index, "  p"),
                            value=value + rng.randrange(3),
                        )
                    for _ in range(
                        1 if is_clean else rng.choice([0, 1, 1, 1, 1, 2, 3])
                    ):
                        reported_value = (
                            value
                            if is_clean
                            else rng.choice(
                                [*[value] * 15, None, 0.0, -value, 10 * value]
                            )
                        )
                        add_row(
                            month_index,
                            rng.choice([30, 70, 130, 131]),
                            **series_fields,
                            period_label=make_period_label(month_index),
                            value=reported_value,
                        )
                for period in (
                    "2019年",
                    "2020年",
                    "2020年度",
                    "2021年1～3月",
                    "2021年10～12月",
                    "2030年",
                ):
                    add_row(
                        30, 0, **series_fields, period_label=period, value=scale * 19.0
                    )
            for _ in range(120):
                industry = rng.choice(EDGE_CASE_INDUSTRIES + REGULAR_INDUSTRIES)
                period = rng.choice(
                    [
                        rng.choice(EDGE_CASE_PERIODS),
                        make_period_label(rng.randrange(36, 44)),
                    ]
                )
                edge_case_fields = {
                    "industry": industry,
                    "period_label": period,
                    "unit": rng.choice(EDGE_CASE_UNITS),
                }
                add_row(
                    rng.randrange(53),
                    0,
                    **base_fields | edge_case_fields,
                    value=rng.choice([None, 0.0, -2.5, 7.0]),
                )
    return rows


def _generate_observations(rng: Random) -> list[dict]:
    rows = sorted(
        _generate_statements(rng),
        key=lambda row: row["loaded_at"] + timedelta(days=rng.randrange(50)),
    )
    for index, row in enumerate(rows):
        row.update(row_id=3 * index - 500, load_id=index // 150 - 2)
    rows += rng.choices(rows[:900], k=200) + [rows[1000]] * 50
    rng.shuffle(rows)
    return rows


def _generate_load_log(rng: Random) -> list[tuple]:
    return [
        (
            load_id,
            rng.choice(["north", "North", "", "south"]),
            _START
            + timedelta(
                days=45 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
            ),
            rng.choice(["truncate", "append", "append", "TRUNCATE", None]),
            rng.choice([None, 150, 150, 7]),
        )
        for load_id in range(-1, 90)
        if load_id != 5
    ]


def _generate_csv_text(rng: Random) -> str:
    column_names = HEADER_LINE.split(",")
    column_order = rng.choice(
        [*[range(8)] * 6, [7, 1, 2, 3, 4, 5, 6, 0], range(9), range(7), [*range(8), 7]]
    )

    def format_line(fields: list[str | None]) -> str:
        texts = [fields[index] or "" for index in column_order]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if rng.random() < 0.8 else text
            for text in texts
        )

    def generate_record() -> list[str | None]:
        industry = rng.choice(rng.choice([EDGE_CASE_INDUSTRIES, REGULAR_INDUSTRIES]))
        period = rng.choice(
            [
                rng.choice(EDGE_CASE_PERIODS),
                make_period_label(49),
                make_period_label(50, "  p"),
                make_period_label(51),
            ]
        )
        value = rng.choice([rng.choice(EDGE_CASE_VALUE_TEXTS), "12", "13", ""])
        return [
            "001",
            "売上高",
            industry,
            rng.choice(["c00", ""]),
            "北,区",
            period,
            "百万円",
            value,
            "note",
        ]

    lines = [format_line(generate_record()) for _ in range(rng.choice([0, 1, 2, 40]))]
    if len(lines) > 2:
        lines += lines[:2] + rng.sample(EDGE_CASE_LINES, 6)
        rng.shuffle(lines)
    header = rng.choice(
        [
            *[format_line([*column_names, ""])] * 8,
            "\ufeff" + format_line([*column_names, ""]),
            "",
            '"tab_code',
        ]
    )
    return rng.choice(["\n", "\r\n"]).join([header, *lines]) + rng.choice(
        ["", "\n", "\r\n", "\r", "\n\n"]
    )


def _generate_landed_files(rng: Random) -> list[tuple]:
    file_names = [
        "a.csv",
        "A.csv",
        "../up.csv",
        "_hidden",
        "地域/1 %+.csv",
        "",
        *(f"{index}.csv" for index in range(14)),
    ]
    contents = [_generate_csv_text(rng) for _ in range(70)] + [
        None,
        "",
        "\n",
        "\ufeff",
        "<html>\n<body>busy</body>\n</html>\n",
    ]
    files = [
        (rng.choice(file_names), _START + timedelta(days=rng.randrange(4)), text)
        for text in contents
    ]
    files += [
        ("same.csv", _START, text) for text in (None, None, contents[0], contents[0])
    ]
    return [(file_id, *file) for file_id, file in enumerate(files, -3)]


def _generate_source_cells(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice(
                [
                    "007",
                    "7",
                    "a/b=c",
                    "_x",
                    "データ %+" * 30,
                    "null",
                    "",
                    "__HIVE_DEFAULT_PARTITION__",
                ]
            ),
            rng.choice(["001", "001", "001", "1", "002"]),
            rng.choice(
                ["売上高", " 売上,高 ", '"', '""', "\\", '\\"', "\t", "null", "", None]
            ),
            rng.choice(rng.choice([EDGE_CASE_INDUSTRIES, REGULAR_INDUSTRIES])),
            rng.choice(["00000", "00000", "00000", "0", "c00"]),
            rng.choice(["全国", "#", None]),
            rng.choice(
                [
                    rng.choice(EDGE_CASE_PERIODS),
                    make_period_label(40),
                    make_period_label(45, "  p"),
                ]
            ),
            rng.choice(EDGE_CASE_UNITS),
            rng.choice(
                [rng.choice(EDGE_CASE_VALUE_TEXTS), "12", "123456789012345678901.25"]
            ),
            rng.choice([None, None, "", "注"]),
        )
        for _ in range(900)
    ]
    return rows + rows[:30]


def _generate_areas() -> list[tuple]:
    """Generate parent and merger links: a 70-link chain, an 11-node cycle with a tail, a self-loop and a dangling reference."""
    links = {f"c{index:02d}": f"c{index + 1:02d}" for index in range(70)} | {
        "c70": "00000",
        "00000": None,
    }
    links |= {f"ring{index}": f"ring{index % 11 + 1}" for index in range(12)} | {
        "self": "self",
        "lost": "nowhere",
    }
    return [
        (
            code,
            None if code == "c03" else "同名",
            target,
            None if code == "c70" else target,
        )
        for code, target in links.items()
    ]


def _generate_label_reviews(rng: Random) -> list[tuple]:
    typos = ["".join(rng.choices("あい𠮷", k=rng.randrange(5, 9))) for _ in range(250)]
    labels = [*typos, *EDGE_CASE_INDUSTRIES, "長い注" * 150, "長い注" * 150 + "。"]
    return [
        (review_id, label, rng.choice([37, 39, 39, None]))
        for review_id, label in enumerate(labels, -7)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    return {
        "observations": _generate_observations(rng),
        "load_log": _generate_load_log(rng),
        "landed_files": _generate_landed_files(rng),
        "source_cells": _generate_source_cells(rng),
        "areas": _generate_areas(),
        "label_reviews": _generate_label_reviews(rng),
        "industry_classes": [
            ("G", None, "情報通信業", True),
            ("37", "G", "通信業", True),
            ("371", "37", "固定電気通信業", False),
            ("39", "G", "情報 ｻｰﾋﾞｽ業", None),
            ("46", "H", "航空運輸業", True),
            ("71", "L", None, False),
            ("9", None, "", True),
        ],
        "category_ranges": [
            (1, 37, 37, None, date(2021, 3, 2), date(2021, 6, 1)),
            (2, 46, 39, "X"),
            (3, None, 99, "Y"),
            (4, -5, 41, "G", None, date(2022, 1, 15)),
            (5, 39, 1000, "H", date(2020, 1, 1)),
            (6, 0, 99, "Z", date(2022, 1, 1), date(2021, 1, 1)),
        ],
    }
