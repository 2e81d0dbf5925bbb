"""DataFrame -> DataFrame operators of the telemetry pipeline and its reports."""
