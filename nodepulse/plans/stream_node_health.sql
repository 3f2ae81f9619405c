-- Continuous node health over the whole input equals the backfill at every tick.
$backfill_node_health
