"""Business rules for vehicle status, traffic levels and speed alerts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels shown on the dashboard and stored in its tables.
UNKNOWN = "未知"
LINE_SUFFIX = "路"
FREE_FLOWING = "通畅"
SLOW = "缓行"
CONGESTED = "拥堵"
OVERSPEED = "超速"
LOW_SPEED = "低速"
MOVING = "moving"
PARKING = "parking"
STATUSES = (MOVING, PARKING, "offline")

FLEET_SIZE = 90
FREE_FLOWING_ABOVE_KMH = 35.0
CONGESTED_BELOW_KMH = 25.0
MAX_SPEED_KMH = 120.0


@dataclass(frozen=True)
class SpeedLimits:
    """Speed thresholds in km/h. A moving bus strictly outside this range triggers an alert."""

    low: float = 20.0
    high: float = 60.0

    def too_fast(self, speed: Column) -> Column:
        return speed > self.high

    def too_slow(self, speed: Column) -> Column:
        return (speed > 0) & (speed < self.low)

    def violated(self, speed: Column) -> Column:
        return self.too_fast(speed) | self.too_slow(speed)

    def alert_type(self, speed: Column) -> Column:
        """Return the alert label for a speed, or null if it triggers no alert."""
        return F.when(self.too_fast(speed), OVERSPEED).when(
            self.too_slow(speed), LOW_SPEED
        )


DEFAULT_LIMITS = SpeedLimits()


def is_moving(speed: Column) -> Column:
    """Check whether speed is positive. Never returns null: a null speed counts as stationary."""
    return F.coalesce(speed > 0, F.lit(False))


def moving_speed(speed: Column) -> Column:
    """Return the speed if positive and null otherwise, so that aggregates skip parked buses."""
    return F.when(speed > 0, speed)


def vehicle_status(speed: Column) -> Column:
    return F.when(speed > 0, MOVING).otherwise(PARKING)


def marker_color(moving: Column) -> Column:
    return F.when(moving, "green").otherwise("red")


def traffic_level(mean_speed: Column) -> Column:
    """Classify a mean speed as free-flowing, slow or congested. Returns null for null input."""
    return (
        F.when(mean_speed > FREE_FLOWING_ABOVE_KMH, FREE_FLOWING)
        .when(mean_speed >= CONGESTED_BELOW_KMH, SLOW)
        .when(mean_speed.isNotNull(), CONGESTED)
    )


def is_known(name: Column) -> Column:
    """Check that a line or station name is neither null nor `UNKNOWN`. Any other text passes."""
    return name.isNotNull() & (name != UNKNOWN)


def fill_unknown(name: Column) -> Column:
    return F.coalesce(name, F.lit(UNKNOWN))


def line_code(line: Column) -> Column:
    """Strip `LINE_SUFFIX` from a line name, returning null if the result is empty."""
    length = F.length(line) - line.endswith(LINE_SUFFIX).cast("int")
    return F.nullif(F.left(line, length), F.lit(""))


def max_travel_distance_m(seconds: Column) -> Column:
    """Return the maximum distance in meters that a bus can travel in the given time."""
    return seconds * MAX_SPEED_KMH / 3.6
