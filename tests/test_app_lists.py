import random

import pytest
from pyspark.sql.functions import size, sort_array

from riskprint.functions.app_lists import AppListSchema, app_names, upload_profile
from tests.helpers import reference_app_names


def make_upload_json(*entries):
    """Build a JSON array string from (name, time) pairs of JSON fragments, omitting fields that are None."""
    fields = ("appName", "lastUpdateTime")
    objects = (
        ",".join(
            f'"{f}":{value}' for f, value in zip(fields, entry) if value is not None
        )
        for entry in entries
    )
    return "[" + ",".join(f"{{{body}}}" for body in objects) + "]"


A, B, C = '"a"', '"b"', '"c"'
SINGLE_APP_UPLOAD = make_upload_json((A, 1))

# All uploads in this module, including the malformed ones, are synthetic test data.
CASES = [
    (None, None, "missing"),
    ("", [], "blank"),
    (" [ ]\n", [], "empty"),
    (make_upload_json((A, 5), (B, 9), (C, 5)), ["b", "a", "c"], "valid"),
    (make_upload_json((A, -1), (B, None), (C, 0.5)), ["c", "b", "a"], "valid"),
    (make_upload_json((A, 2**62), (B, 2**62 + 1), (C, 0.5)), ["b", "a", "c"], "valid"),
    (make_upload_json((A, 5), (B, "5.0"), (C, "50e-1")), ["a", "b", "c"], "valid"),
    (
        make_upload_json((None, 5), ("null", 9), (A, None), (A, None)),
        [None, "a", "a"],
        "valid",
    ),
    (make_upload_json((A, '"10"'), (B, '"9"')), ["b", "a"], "valid"),
    (make_upload_json((A, '"Ａ"'), (B, '"\U0001f3b2"')), ["b", "a"], "valid"),
    (make_upload_json((A, "null")), ["a"], "valid"),
    (
        make_upload_json(("0.0001", 3), ("12345678.5", 2), ("1e400", 1)),
        ["0.0001", "12345678.5", "Infinity"],
        "valid",
    ),
    (make_upload_json(("-1e7", 2), ("1e16", 1)), ["-10000000.0", "1e+16"], "valid"),
    (make_upload_json(("2.5e-5", 2), ('"1.0E7"', 1)), ["2.5e-05", "1.0E7"], "valid"),
    (
        '[{"appName":"a"}],[{"lastUpdateTime":-8613577402911046303}]]} junk',
        [],
        "malformed",
    ),
    (
        make_upload_json((12, 3), ("true", 2), ('{"b": [1.50], "a": null}', 1)),
        ["12", "true", '{"b":[1.5],"a":null}'],
        "valid",
    ),
    (make_upload_json((r'" é\t\"},{"', 1), ('""', 0)), [' é\t"},{', ""], "valid"),
    ('[{"appName":"a","appName":"b","AppName":"c"}]', ["b"], "valid"),
    (
        '[{"appName":"a","lastUpdateTime":"x","lastUpdateTime":1},{"appName":"b","lastUpdateTime":2}]',
        ["b", "a"],
        "valid",
    ),
    (make_upload_json((A, '"7"'), (B, 3)), [], "unsortable"),
    (make_upload_json((A, '"7"'), (None, None)), [], "unsortable"),
    (make_upload_json((A, "null"), (B, "null")), [], "unsortable"),
    (make_upload_json((A, "true"), (B, 1)), [], "unsortable"),
    *(
        (text, [], "malformed")
        for text in (
            *(
                "  ",
                "no access",
                "null",
                "7",
                '"[]"',
                "[1]",
                "[null]",
                "[[]]",
                '[""]',
                '{"appName":"a"}',
                "[{},]",
            ),
            *(
                "[{'appName':'a'}]",
                SINGLE_APP_UPLOAD[:-1],
                SINGLE_APP_UPLOAD[:-4],
                SINGLE_APP_UPLOAD + "]",
                SINGLE_APP_UPLOAD + " again",
                SINGLE_APP_UPLOAD + SINGLE_APP_UPLOAD,
                f"{SINGLE_APP_UPLOAD},{SINGLE_APP_UPLOAD}",
                SINGLE_APP_UPLOAD + "]}",
            ),
            *(
                f'{SINGLE_APP_UPLOAD}],"more":[{SINGLE_APP_UPLOAD}',
                make_upload_json((A, "NaN")),
                make_upload_json((A, "01")),
                make_upload_json((r'"\q"', 1)),
                make_upload_json(('"\t"', 1)),
            ),
        )
    ),
]


def parse_and_collect(spark, texts, *columns):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        tuple(row[1:])
        for row in df.select("place", *columns).orderBy("place").collect()
    ]


def generate_random_upload(rng):
    """Generate a synthetic upload with edge-case values, corrupted by one edit about half the time."""
    names = [A, B, C, '"null"', "null", None, "7", "[1, {}]"]
    times = rng.choice(
        [
            [1, 2, 3],
            [1, None, 2.5, "-0.0"],
            ['"1"', '"b"', '""'],
            [1, '"1"', "null", "[]", None],
        ]
    )
    text = make_upload_json(
        *((rng.choice(names), rng.choice(times)) for _ in range(rng.randrange(6)))
    )
    offset = rng.randrange(len(text) + 1)
    corrupted = [
        text[:offset],
        text[:offset] + text[offset + 1 :],
        text[:offset] + rng.choice('[]{},:" \\') + text[offset:],
    ]
    return rng.choice([text, text, text, *corrupted])


def test_parses_app_names_and_upload_status(spark):
    texts = [text for text, _, _ in CASES]
    assert (
        parse_and_collect(
            spark, texts, "text", app_names("text"), upload_profile("text")["status"]
        )
        == CASES
    )


@pytest.mark.parametrize(
    "layout",
    [
        AppListSchema(),
        AppListSchema(descending=False),
        AppListSchema(sort_field="appName", descending=False),
    ],
)
def test_random_uploads_match_reference_parser(spark, layout):
    rng = random.Random(1)
    texts = [generate_random_upload(rng) for _ in range(4_000)]
    expected = [
        (
            text,
            reference_app_names(
                text, layout.name_field, layout.sort_field, layout.descending
            ),
        )
        for text in texts
    ]
    assert (
        parse_and_collect(spark, texts, "text", app_names("text", layout)) == expected
    )


def test_ordered_and_unordered_parsing_return_same_names(spark):
    rng = random.Random(2)
    texts = [None, *(generate_random_upload(rng) for _ in range(2_000))]
    result_rows = parse_and_collect(
        spark,
        texts,
        *(sort_array(app_names("text", ordered=ordered)) for ordered in (True, False)),
    )
    assert all(
        ordered_names == unordered_names
        for ordered_names, unordered_names in result_rows
    )


def test_profile_counts_entries_of_valid_uploads_only(spark):
    texts = [
        make_upload_json((A, 1), (None, 2), ("null", None)),
        make_upload_json((A, "null")),
        make_upload_json((A, 1), (None, '"2"')),
    ]
    profiles = [
        tuple(profile)
        for (profile,) in parse_and_collect(spark, texts, upload_profile("text"))
    ]
    assert profiles == [("valid", 3, 2, 1), ("valid", 1, 0, 0), ("unsortable", 0, 0, 0)]


def test_large_upload_is_not_truncated(spark):
    text = make_upload_json(*((f'"app{i}"', i) for i in range(50_000)))
    assert parse_and_collect(
        spark, [text], size(app_names("text")), app_names("text")[0]
    ) == [(50_000, "app49999")]
