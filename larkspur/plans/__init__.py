"""End-to-end jobs. Each job reads its tables from a data folder, runs the
operators and returns the result as a DataFrame; jobs that load or alert also
write to the warehouse folder (``larkspur.session.warehouse_root``)."""
