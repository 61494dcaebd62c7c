"""Sources and sinks: landed invoice lines, CSV exports, workbook files, models."""
