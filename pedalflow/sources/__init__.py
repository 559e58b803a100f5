"""Sources and sinks: the landing area, archives, CSV records, the lake, the seed."""
