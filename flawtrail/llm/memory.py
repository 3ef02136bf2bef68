"""Keep the Spark driver JVM within a small container's memory limit during jobs with many steps.

JIT compilation of Spark's planner allocates a few hundred MB of native memory, which the C allocator retains after it
is freed. This memory counts against the container limit and cannot be reclaimed by garbage collection.
"""

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
_INVOKE_TYPES = [
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
]


def trim_native_heap(spark: SparkSession) -> None:
    """Release freed native memory to the OS, like ``jcmd System.trim_native_heap`` (Java 17.0.9 and later)."""
    diagnostic_command(spark, "systemTrimNativeHeap")


def diagnostic_command(spark: SparkSession, name: str) -> str | None:
    """Run a JVM diagnostic command without arguments and return its output, or None if it is unsupported."""
    java, javax = spark._jvm.java, spark._jvm.javax
    load_class = java.lang.Class.forName
    new_array = spark.sparkContext._gateway.new_array
    types, arguments = (
        new_array(element_type, len(_INVOKE_TYPES))
        for element_type in (java.lang.Class, java.lang.Object)
    )
    types[:] = [*map(load_class, _INVOKE_TYPES)]
    arguments[:2] = javax.management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN), name
    # Py4J cannot access the JDK's internal implementation, so look up the method on the public interface.
    invoke = load_class("javax.management.MBeanServer").getMethod("invoke", types)
    with suppress(Py4JJavaError):
        return invoke.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    return None
