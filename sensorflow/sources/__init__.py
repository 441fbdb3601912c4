"""Sources: landed tables, text lines, feed parsing, replayable streams and generators."""
