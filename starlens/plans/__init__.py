"""Jobs that compose the operators, and one function per published query."""
