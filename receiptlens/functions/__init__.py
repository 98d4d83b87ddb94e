"""Column expressions for text, annotations, boxes, labels and counts. All run in the JVM."""
