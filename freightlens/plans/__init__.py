"""Reports, dashboard datasets and the scheduled batches that write them."""
