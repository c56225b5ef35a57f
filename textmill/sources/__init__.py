"""Line sources: line tables, raw text files numbered per file, delimited fields and multi-line records."""
