-- Continuous traffic snapshots over the whole input equal the backfill at every tick.
$backfill_interface_traffic
