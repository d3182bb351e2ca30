"""Boundary and edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from pitwall.functions import cells, geo, labels, severity, times, values
from tests.comparison import to_tuples
from tests.rows import day

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper asserting that `function` maps each key of `cases`, cast to `data_type`, to its value."""

    def assert_outputs(function, data_type, cases):
        input_df = spark.range(1).select(
            F.explode(F.lit(list(cases)).cast(f"array<{data_type}>")).alias("value")
        )
        assert [
            output for (output,) in to_tuples(input_df.select(function(F.col("value"))))
        ] == list(cases.values())

    return assert_outputs


BANDS = {
    None: None,
    -7: "Baja",
    0: "Baja",
    99: "Baja",
    100: "Media",
    199: "Media",
    200: "Alta",
}


def test_altitude_bands_have_inclusive_lower_bounds(check):
    check(labels.altitude_category, "int", BANDS)
    check(
        lambda altitude: labels.altitude_category(altitude, (0, 1)),
        "int",
        {-1: "Baja", 0: "Media", 1: "Alta"},
    )


def test_apply_rule_matches_native_altitude_bands_and_skips_nulls(check):
    check(
        lambda altitude: values.apply_rule(labels.band_of_altitude, altitude),
        "int",
        BANDS,
    )


def test_apply_rule_passes_integers_and_allows_null_results(check):
    def format_altitude(metres):
        return f"{metres!r} m" if metres else None

    check(
        lambda altitude: values.apply_rule(format_altitude, altitude),
        "int",
        {5: "5 m", 0: None, None: None},
    )


def test_international_race_type_requires_exact_circuit_ref_match(check):
    local_cases = dict.fromkeys(["Sepang", "sepang ", "", None], "Local")
    check(
        labels.race_type,
        "string",
        dict.fromkeys(["albert_park", "sepang", "bahrain"], "Internacional")
        | local_cases,
    )


def test_near_equator_bounds_are_exclusive(check):
    far_cases = dict.fromkeys([-10.0, 10.0, NAN, -INFINITY, None], "Lejos del ecuador")
    check(
        labels.near_equator,
        "double",
        dict.fromkeys([-9.99, 0.0, 9.99], "Cerca del ecuador") | far_cases,
    )


def test_truncated_abs_diff_truncates_and_returns_null_if_non_finite_or_out_of_range(
    check,
):
    cases = {
        3.9: 2,
        -1.9: 2,
        1.0: 0,
        NAN: None,
        INFINITY: None,
        1e300: None,
        None: None,
    }
    check(lambda number: values.truncated_abs_diff(number, F.lit(1.0)), "double", cases)


def test_floor_divide_rounds_down_without_precision_loss(check):
    check(
        lambda number: values.floor_divide(number, 10),
        "bigint",
        {n: n // 10 for n in (-11, -10, -1, 9, 2**63 - 1)},
    )


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "int",
            {"+3": 3, "007": 7, "-2147483648": -(2**31)},
            ["2147483648", "2004.0", " 4", "4\n", "88m", "٣"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1e3", "1L"]),
        (
            "double",
            {"1e1": 10.0, ".5": 0.5, "-5.": -5.0, "NaN": "NaN"},
            ["12d", "1,5", "0x10", "1e999", "."],
        ),
        (
            "date",
            {"2000-02-29": date(2000, 2, 29)},
            ["2011-02-30", "2009/03/29", "2009-03", "2009-03-29 10:00"],
        ),
    ],
)
def test_parse_cell_enforces_strict_format_per_type(check, data_type, valid, invalid):
    check(
        lambda text: cells.parse_cell(text, data_type),
        "string",
        valid | dict.fromkeys([*invalid, r"\N", "", None]),
    )


def test_csv_parsers_handle_quotes_consistently(check):
    array_cases = {
        '1,"a, b",#c': ["1", "a, b", "#c"],
        r'"say \"go\", now", pad ,"\N"': ['say "go", now', " pad ", r"\N"],
        r'"back\\",,""': ["back\\", "", ""],
    }
    check(cells.all_cells, "string", array_cases)
    struct_cases = {
        line: {name: text or None for name, text in zip("abc", texts)}
        for line, texts in array_cases.items()
    }
    check(
        lambda line: cells.parse_csv_line(line, "abc").dropFields("misfit"),
        "string",
        struct_cases,
    )


def test_cell_count_includes_empty_cells(check):
    check(cells.cell_count, "string", {"a": 1, ",": 2, "a,b,": 3, '"a,b",c': 2})
    expected_malformed = {"a": True, ",": False, "a,b,": True}
    check(
        lambda line: cells.parse_csv_line(line, "ab")["misfit"].isNotNull(),
        "string",
        expected_malformed,
    )


def test_only_known_severities_have_a_rank(check):
    ranks = {"LOW": 0, "MEDIUM": 1, "HIGH": 2, "CRITICAL": 3}
    check(
        severity.rank_of, "string", ranks | dict.fromkeys(["ERROR", " HIGH", "", None])
    )
    check(
        severity.severity_with_rank,
        "int",
        {rank: name for name, rank in ranks.items()} | {None: None},
    )
    assert [
        severity.threshold_rank(name) for name in ("low", "Critical", "severe", "")
    ] == [0, 3, 2, 2]


@pytest.mark.usefixtures("foreign_settings")
def test_dates_and_timestamps_use_utc_regardless_of_session_time_zone(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    check(
        times.utc_day,
        "timestamp",
        {day(0): date(2026, 1, 1), before_epoch: date(1969, 12, 31)},
    )
    check(
        times.utc_month,
        "timestamp",
        {day(30.99): date(2026, 1, 1), day(31): date(2026, 2, 1)},
    )
    # 02:30 on this date falls in the session time zone's daylight saving time gap.
    start_time_cases = {
        "02:30:00": datetime(2009, 3, 8, 2, 30, tzinfo=UTC),
        "24:00:00": None,
        "14:00": None,
        None: None,
    }
    check(
        lambda text: times.utc_timestamp(F.lit(date(2009, 3, 8)), text),
        "string",
        start_time_cases,
    )


def test_great_circle_distance_is_accurate_for_nearby_and_antipodal_points(spark):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    position_pairs = [
        ((12.5, 7.0), (12.5, 7.0)),
        ((0.0, 179.5), (0.0, -179.5)),
        ((0.0, 0.0), (1e-7, 0.0)),
    ]
    position_pairs.append(((30.0, 10.0), (-30.0, -170.0)))
    position_type = "struct<latitude: double, longitude: double>"
    distances_df = spark.createDataFrame(
        position_pairs, f"a {position_type}, b {position_type}"
    ).select(geo.great_circle_km("a", "b"))
    expected = [degrees * km_per_degree for degrees in (0, 1, 1e-7, 180)]
    assert [km for (km,) in distances_df.collect()] == pytest.approx(
        expected, rel=1e-9, abs=0
    )
