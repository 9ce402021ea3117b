"""Domain-independent DataFrame operators, all of which tolerate skew from a single hot key."""
