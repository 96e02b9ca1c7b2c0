"""Thresholds, geofences and labels of the trip transform, as one frozen value."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Box:
    """A latitude/longitude rectangle; both edges count as inside."""

    label: str
    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# Airport drop-off geofences, checked in this order; the first match wins.
AIRPORTS: tuple[Box, ...] = (
    Box("JFK", 40.63, 40.65, -73.78, -73.76),
    Box("LGA", 40.77, 40.78, -73.88, -73.86),
)

# Payment codes and their labels; any other code, and NULL, is "Other".
PAYMENT_LABELS: tuple[tuple[int, str], ...] = (
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided Trip"),
)


@dataclass(frozen=True)
class EtlConfig:
    """Parameters of the trip transform.

    ``fare_quantile`` is the share of valid fares kept by the outlier trim.
    ``relative_error`` is the rank error of the approximate cutoff; 0 asks for
    the exact lower discrete percentile.
    """

    fare_quantile: float = 0.95
    relative_error: float = 0.01
    short_below: float = 2.0
    long_above: float = 10.0
    weekend_days: tuple[int, ...] = (1, 7)
    airports: tuple[Box, ...] = AIRPORTS
    regular_label: str = "Regular"
    payment_labels: tuple[tuple[int, str], ...] = PAYMENT_LABELS
    other_payment_label: str = "Other"
    min_passengers: int = 1

    def exact(self) -> "EtlConfig":
        """The same configuration with the exact fare cutoff."""
        return replace(self, relative_error=0.0)


DEFAULT_CONFIG = EtlConfig()
EXACT_CONFIG = DEFAULT_CONFIG.exact()
