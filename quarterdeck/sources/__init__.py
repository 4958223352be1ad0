"""Sources and sinks: raw tables, the paged JSON source, landed files, stored layers."""
