"""Writers: the partitioned fact table, metric tables, JSON reports and catalog entries."""
