"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside this module is an independent statement of a
job's result over tables registered under their own names.  Tests run it in
DuckDB and compare with the Spark job.  Parameters are ``$name``
placeholders filled from :class:`nodepulse.config.RunConfig` defaults.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from nodepulse.config import INTERFACE_TICKS, NODE_HEALTH_TICKS, SPAN_END, SPAN_START, RunConfig
from nodepulse.functions.time import epoch_of_local

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def parameters(cfg: RunConfig | None = None) -> dict[str, object]:
    cfg = cfg or RunConfig()
    return {
        "as_of": cfg.as_of,
        "as_of_epoch": epoch_of_local(cfg.as_of, cfg.local_offset),
        "tenant": cfg.tenant,
        "lookback": cfg.lookback_seconds,
        "before": cfg.band_before_seconds,
        "after": cfg.band_after_seconds,
        "ttl": cfg.ttl_seconds,
        "ticket_lookback": cfg.ticket_lookback_seconds,
        "orgs": ", ".join("'" + o.replace("'", "''") + "'" for o in cfg.organizations),
        "nh_first": NODE_HEALTH_TICKS[0],
        "nh_last": NODE_HEALTH_TICKS[1],
        "nh_step": NODE_HEALTH_TICKS[2],
        "if_first": INTERFACE_TICKS[0],
        "if_last": INTERFACE_TICKS[1],
        "if_step": INTERFACE_TICKS[2],
        "sweep_first": _sweep_first(),
        "span_start": SPAN_START,
        "span_end": SPAN_END,
    }


# Placeholders that stand for the whole statement of another file.
INCLUDES = {
    "node_health": "node_health_snapshot",
    "status_changes": "node_status_changes",
    "current_status": "current_node_status",
    "cpu_snapshot": "cpu_snapshot",
    "traffic_snapshot": "interface_traffic_snapshot",
    "error_snapshot": "interface_error_snapshot",
    "backfill_node_health": "backfill_node_health",
    "backfill_interface_traffic": "backfill_interface_traffic",
    "band_join": "response_cpu_band_join",
    "outages": "node_outage_intervals",
}


def _sweep_first() -> str:
    from nodepulse.plans.history import NODE_HEALTH_SCHEDULE, retained_ticks

    return retained_ticks(NODE_HEALTH_SCHEDULE, NODE_HEALTH_SCHEDULE.last_tick, RunConfig().ttl_seconds).first


def load(name: str, cfg: RunConfig | None = None, **extra: object) -> str:
    """The reference SQL of ``name`` with parameters and included statements substituted."""
    text = (_HERE / f"{name}.sql").read_text()
    values = {**parameters(cfg), **extra}
    for placeholder, other in INCLUDES.items():
        if f"${placeholder}" in text and placeholder not in values:
            values[placeholder] = _strip_comments(load(other, cfg, **extra))
    return Template(text).substitute(values)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
