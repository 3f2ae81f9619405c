"""Run parameters shared by the jobs.

A run is fully described by a frozen :class:`RunConfig`.  ``as_of`` is the
single notion of "now" for a run: every look-back window is bounded above by
it, so a run can be replayed later and produce the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Fixed UTC offset of the monitored network's wall clock.
LOCAL_OFFSET = "-06:00"
LOCAL_OFFSET_SECONDS = -6 * 3600

# Telemetry span covered by the sample tables; times outside it are clock skew.
SPAN_START = "2026-03-02 00:00:00"
SPAN_END = "2026-03-03 06:00:00"

# Help-desk organisations that make up the monitored tenant, matched exactly.
TENANT_ORGANIZATIONS = (
    "SERVICIO DE RECAUDACION ESTATAL",
    "SERVICIO DE RECAUDACION ESTATAL SRE",
    "FIDEICOMISO DE PAGOS NUMERO 40213",
)

# Tick schedules of the periodic jobs (local wall-clock times).
NODE_HEALTH_TICKS = ("2026-03-02 00:04:00", "2026-03-03 06:00:00", 240)
INTERFACE_TICKS = ("2026-03-02 00:05:00", "2026-03-03 06:00:00", 300)

DEFAULT_AS_OF = "2026-03-02 12:00:00"


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one snapshot run.

    ``as_of`` is a local wall-clock time (``yyyy-MM-dd HH:mm:ss``).  The
    look-back is a strict lower bound (``as_of - lookback < ts <= as_of``);
    the response/CPU band is inclusive on both ends.
    """

    as_of: str = DEFAULT_AS_OF
    tenant: str = "SRE"
    lookback_seconds: int = 360
    band_before_seconds: int = 149
    band_after_seconds: int = 149
    ttl_seconds: int = 24 * 3600
    ticket_lookback_seconds: int = 300
    ticket_cadence_seconds: int = 300
    organizations: tuple[str, ...] = field(default=TENANT_ORGANIZATIONS)
    local_offset: str = LOCAL_OFFSET

    def at(self, as_of: str) -> "RunConfig":
        """The same configuration at another run time."""
        return replace(self, as_of=as_of)
