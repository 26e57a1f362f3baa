"""JVM-native column expressions for labels, periods, units and CSV lines, plus public holiday rules."""
