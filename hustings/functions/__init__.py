"""JVM-native expressions over named columns, independent of session time zone and ANSI mode."""
