"""Canonical string formatting of floating-point numbers. Record hashes depend on this format."""

from quayside.functions.sql import array, case_when, let


def format_double(value: str) -> str:
    """Format a double as the shortest string that round-trips to the same value.

    Use fixed-point notation with at least one decimal place (``7.0``, ``12345678.0``), or scientific notation
    (``5e-05``, ``1.5e+16``) below 0.0001 and from 1e16 up. Spark's own cast matches only from 0.001 to 1e7.
    """
    fixed_point = r"regexp_replace(string(CAST(string(x) AS DECIMAL(38, 21))), r'(\.\d+?)0*$', '$1')"
    scientific = rf"regexp_replace({_format_shortest_scientific('x')}, r'\.?0*e', 'e')"
    formatted = case_when(
        ("x IS NULL OR x = 0D OR abs(x) >= 1e-3 AND abs(x) < 1e7", "string(x)"),
        ("abs(x) >= 1e-4 AND abs(x) < 1e16", fixed_point),
        ("abs(x) = double('Infinity')", "if(x > 0D, 'inf', '-inf')"),
        otherwise=scientific,
    )
    return let("x", value, formatted)


def _format_shortest_scientific(x: str) -> str:
    """Format ``x`` in scientific notation, increasing the precision until it round-trips.

    Java 17 prints extra digits, so its output cannot be used directly. If the value fits in a
    BIGINT, its exact digits are rounded, which avoids rounding twice.
    """
    round_trips = f"attempt -> double(attempt) = {x}"
    integer_candidates = array(
        f"string(bround(bigint({x}), {-dropped_digits}))"
        for dropped_digits in (4, 3, 2, 1, 0)
    )
    scientific_candidates = array(
        f"format_string('%.{precision}e', {x})" for precision in (14, 15, 16)
    )
    mantissa = rf"regexp_replace(filter({integer_candidates}, {round_trips})[0], r'^-?\d', '$0.')"
    return f"""if(
        abs({x}) >= 1e16 AND abs({x}) < 9.22337203685e18,
        concat({mantissa}, 'e+', length(string(bigint(abs({x})))) - 1),
        filter({scientific_candidates}, {round_trips})[0])"""
