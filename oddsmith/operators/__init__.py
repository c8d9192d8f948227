"""DataFrame operators, independent of how and where their input is stored."""
