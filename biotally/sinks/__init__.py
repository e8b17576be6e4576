"""Writers: headed CSV reports, per-provider report files, topic publishing
and whole-table replacement."""
