"""Socket log reports covering data quality, services and trends across runs.

Reports read *records* (:func:`fleetweave.operators.records.parse_valid_records`) or *traffic*
(:func:`fleetweave.operators.connections.parse_log_traffic`). Each starts with an aggregation, so
the log is parsed once and rows for high-volume hosts or servers are combined before the first
shuffle. Window functions run later, when a partition has at most a row or two per run or per port.
"""
