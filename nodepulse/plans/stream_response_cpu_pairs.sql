-- The continuous interval join over the whole input equals the batch band join.
$band_join
