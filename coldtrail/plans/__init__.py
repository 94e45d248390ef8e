"""Jobs that compose operators into pipeline steps and persist their results and validation evidence."""
