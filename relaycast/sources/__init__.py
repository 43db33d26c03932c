"""Sources and sinks: table folders, landed contact files, topic-shaped outputs."""
