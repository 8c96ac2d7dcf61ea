"""Wire format definition shared by the encoder and the decoder.

A frame is 20 bytes, big-endian::

    0-7    event time in Unix milliseconds
    8-9    CAN id, which identifies the sensor
    10     data length code (dlc), always 8
    11-18  data, padded with zero bytes
    19     checksum: XOR of bytes 8 to 18
"""

from dataclasses import dataclass

FRAME_BYTES = 20
DATA_BYTES = 8
MAX_TS_MS = 253_402_300_799_999  # the last millisecond of the year 9999
UNKNOWN_SENSOR = "UNKNOWN"


@dataclass(frozen=True)
class Signal:
    """A field in the data bytes, decoded as ``field / divisor + bias`` and rounded to ``places`` decimals."""

    name: str
    start_byte: int
    byte_count: int
    divisor: float
    bias: int = 0
    places: int = 0
    is_signed: bool = False

    @property
    def bits(self) -> int:
        return 8 * self.byte_count

    @property
    def field_range(self) -> tuple[int, int]:
        """The minimum and maximum integers that the field can hold."""
        min_value = -(1 << self.bits - 1) if self.is_signed else 0
        return min_value, min_value + (1 << self.bits) - 1


@dataclass(frozen=True)
class Sensor:
    name: str
    can_id: int
    signals: tuple[Signal, ...]

    @property
    def data_column(self) -> str:
        """The name of the column holding this sensor's data bytes in a multi-sensor row."""
        return f"{self.name.lower()}_data"


# CAN ids, field positions and scaling of the six sensors.
SPEED = Sensor("SPEED", 0x0B0, (Signal("speed_kmh", 0, 2, divisor=100, places=2),))
RPM = Sensor("RPM", 0x0C0, (Signal("rpm", 0, 2, divisor=4),))
FUEL = Sensor("FUEL", 0x1A0, (Signal("fuel_pct", 0, 1, divisor=2.55, places=1),))
GPS = Sensor(
    "GPS",
    0x300,
    (
        Signal("latitude", 0, 4, divisor=100_000, bias=-90, places=5),
        Signal("longitude", 4, 4, divisor=100_000, bias=-180, places=5),
    ),
)
ACCEL = Sensor(
    "ACCEL",
    0x400,
    (
        Signal("accel_x", 0, 2, divisor=1000, bias=-8, places=3, is_signed=True),
        Signal("accel_y", 2, 2, divisor=1000, bias=-8, places=3, is_signed=True),
        Signal("accel_z", 4, 2, divisor=1000, bias=-8, places=3, is_signed=True),
    ),
)
BATTERY = Sensor(
    "BATTERY",
    0x500,
    (
        Signal("battery_v", 0, 2, divisor=100, places=2),
        Signal("battery_soc", 2, 1, divisor=1),
    ),
)

SENSORS = (SPEED, RPM, FUEL, GPS, ACCEL, BATTERY)
SIGNALS = tuple(signal for sensor in SENSORS for signal in sensor.signals)
SIGNAL_NAMES = tuple(signal.name for signal in SIGNALS)

# The decoded and wide tables store these sensors as numeric columns, and the other two as hex strings.
NUMERIC_SENSORS = (SPEED, RPM, FUEL, GPS)
NUMERIC_COLUMNS = tuple(
    signal.name for sensor in NUMERIC_SENSORS for signal in sensor.signals
)
