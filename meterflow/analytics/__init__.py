"""Reports on water use, leaks and metering hardware."""
