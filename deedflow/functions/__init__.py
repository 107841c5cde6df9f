"""Native column expressions. All of them run in the JVM, and none raises on invalid input."""
