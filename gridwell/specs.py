"""Report specifications: the constants that distinguish one report family from another.

Crude oil and natural gas reports share one layout and one algorithm; only these values differ.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportSpec:
    """Describes one report family and the production table it reloads."""

    source_name: str
    title_marker: str
    stop_prefix: str
    multiplier: float
    target_table: str
    aliases: tuple[tuple[str, str], ...] = field(default=())
    operator_label: str = "AER Summary"
    sheet: str = "Tables"
    province: str = "AB"
    header_offset: int = 1
    data_offset: int = 3
    year_min: int = 1900
    year_max: int = 2100


# Crude oil: table S4.1, volumes in thousand m3/d.
CRUDE_OIL = ReportSpec(
    source_name="crude_oil",
    title_marker="Table S4.1",
    stop_prefix="number of wells placed on production",
    multiplier=1000.0,
    target_table="oil_production",
)

# Natural gas: table S5.1, volumes in million m3/d; the footnoted label "Gasa" means "Gas".
NATURAL_GAS = ReportSpec(
    source_name="natural_gas",
    title_marker="Table S5.1",
    stop_prefix="number of new wells placed on production",
    multiplier=1000000.0,
    target_table="gas_production",
    aliases=(("Gasa", "Gas"),),
)

# Run order of the scheduled refresh.
SPECS: tuple[ReportSpec, ...] = (CRUDE_OIL, NATURAL_GAS)


def spec_for(source_name: str) -> ReportSpec:
    for spec in SPECS:
        if spec.source_name == source_name:
            return spec
    raise KeyError(f"no report spec for source {source_name!r}")
