"""Classifications as column expressions: population, locale, speed and upgrade class.

All are ``when`` chains or small literal maps evaluated inside generated
code; no lookup needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Survey locale codes and their descriptions.
LOCALE_LABELS = {
    11: "City Large",
    12: "City Midsize",
    13: "City Small",
    21: "Suburban Large",
    22: "Suburban Midsize",
    23: "Suburban Small",
    31: "Town Fringe",
    32: "Town Distant",
    33: "Town Remote",
    41: "Rural Fringe",
    42: "Rural Distant",
    43: "Rural Remote",
}

# Population sentinels of the survey: closed entity, suppressed value.
CLOSED_POPULATION, SUPPRESSED_POPULATION = -3, -9

# Five population bands: upper bounds (exclusive) and labels.
FIVE_BANDS = ((5000, "under5k"), (25000, "5k_25k"), (50000, "25k_50k"), (100000, "50k_100k"))
FIVE_BANDS_TOP = "over100k"

# Function/product pairs whose connections can be upgraded (class 2).
UPGRADEABLE_PAIRS = (
    ("Copper", "Cable Modem"),
    ("Copper", "Switched Multimegabit Data System"),
    ("Other", "Other"),
    ("Other", "Broadband Over Power Lines"),
    ("Other", "Radio Loop"),
    ("Wireless", "Microwave"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sentinels(pop: Column) -> Column:
    return (
        F.when(pop == CLOSED_POPULATION, F.lit("closedAE"))
        .when(pop == SUPPRESSED_POPULATION, F.lit("suppressed"))
        .when(pop.isNull(), F.lit("unknown"))
    )


def population_two(c: str | Column) -> Column:
    """closedAE, suppressed, unknown, under50 (< 50000) or over50."""
    pop = _col(c)
    return _sentinels(pop).when(pop < 50000, F.lit("under50")).otherwise(F.lit("over50"))


def population_five(c: str | Column) -> Column:
    """Sentinel labels, then under5k, 5k_25k, 25k_50k, 50k_100k, over100k.

    Sentinels are tested before the ranges; other negative values fall into
    the lowest band.
    """
    pop = _col(c)
    out = _sentinels(pop)
    for bound, label in FIVE_BANDS:
        out = out.when(pop < bound, F.lit(label))
    return out.otherwise(F.lit(FIVE_BANDS_TOP))


def locale_code(*candidates: str | Column) -> Column:
    """The first candidate that is one of the twelve locale codes, else null."""
    out = None
    for c in candidates:
        col = _col(c)
        valid = col.isin(*LOCALE_LABELS)
        out = F.when(valid, col) if out is None else out.when(valid, col)
    return out


def locale_label(code: str | Column) -> Column:
    mapping = F.create_map(*[x for k, v in LOCALE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[_col(code)]


def locale_top_level(code: str | Column) -> Column:
    """First word of the locale label (City, Suburban, Town, Rural)."""
    return F.split(locale_label(code), " ").getItem(0)


def to_mbps(speed: str | Column, unit: str | Column) -> Column:
    """Speed in Mbps: Gbps x 1000, Mbps as is, any other or null unit null."""
    s, u = _col(speed), _col(unit)
    return F.when(u == "Gbps", s * 1000).when(u == "Mbps", s)


def speed_tier(download: str | Column, upload: str | Column, unknown_upload: str | None = None) -> Column:
    """unserved < 25, underserved < 100, served_not_gigabit < 1000 or upload < 1000, gigabit.

    A gigabit download with an unknown upload gets ``unknown_upload`` (null by
    default); an unknown download gives null.
    """
    d, u = _col(download), _col(upload)
    fast = d >= 1000
    return (
        F.when(d < 25, F.lit("unserved"))
        .when(d < 100, F.lit("underserved"))
        .when(d < 1000, F.lit("served_not_gigabit"))
        .when(fast & (u < 1000), F.lit("served_not_gigabit"))
        .when(fast & (u >= 1000), F.lit("gigabit"))
        .when(fast & u.isNull(), F.lit(unknown_upload))
    )


def symmetric_gigabit(download: str | Column, upload: str | Column) -> Column:
    """Both directions at least 1000 Mbps; false when either is unknown."""
    return F.coalesce((_col(download) >= 1000) & (_col(upload) >= 1000), F.lit(False))


def gigabit_request(speed: str | Column, unit: str | Column) -> Column:
    """At least 1 Gbps requested, whichever unit the speed is given in."""
    s, u = _col(speed), _col(unit)
    return F.coalesce(((u == "Gbps") & (s >= 1)) | ((u == "Mbps") & (s >= 1000)), F.lit(False))


def connection_rank(function: str | Column, product: str | Column) -> Column:
    """Preference among connections: Fiber 1, Copper cable modem 2, anything else 9."""
    f, p = _col(function), _col(product)
    return F.when(f == "Fiber", 1).when((f == "Copper") & (p == "Cable Modem"), 2).otherwise(9)


def speed_benchmark(download: str | Column, population: str | Column) -> Column:
    """Bandwidth target by service population.

    Sentinel or missing population gives 'computation error'; met when the
    download is at least 100 Mbps for populations under 50000, or at least
    1000 Mbps; otherwise 'not met'.
    """
    d, pop = _col(download), _col(population)
    error = pop.isNull() | pop.isin(CLOSED_POPULATION, SUPPRESSED_POPULATION)
    met = ((d >= 100) & (pop < 50000)) | (d >= 1000)
    return F.when(error, F.lit("computation error")).when(met, F.lit("met")).otherwise(F.lit("not met"))


def upgrade_class(download: str | Column, upload: str | Column, function: str | Column,
                  product: str | Column) -> Column:
    """class1 symmetric gigabit; class2 fiber or an upgradeable pair; otherwise class3."""
    f, p = _col(function), _col(product)
    pair = F.lit(False)
    for fn, prod in UPGRADEABLE_PAIRS:
        pair = pair | ((f == fn) & (p == prod))
    upgradeable = F.coalesce((f == "Fiber") | pair, F.lit(False))
    return (
        F.when(symmetric_gigabit(download, upload), F.lit("class1"))
        .when(upgradeable, F.lit("class2"))
        .otherwise(F.lit("class3"))
    )
