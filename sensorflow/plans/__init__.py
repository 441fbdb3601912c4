"""Physical-plan building blocks: ordered chunks, keyed prefix scans, global watermarks."""
