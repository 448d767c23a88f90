"""Sources and sinks: the report file catalog, document decoding, input table folders and the layer store."""
