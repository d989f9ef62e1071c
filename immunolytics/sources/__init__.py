"""Sources and sinks: raw extract reads, workbook ingest, CSV export, warehouse writes."""
