"""Reading a sales table over JDBC in parallel key ranges, from an in-memory Derby database
that lives inside the test's own JVM (no server, no port)."""

from docshift.sources.tables import read_jdbc_table, read_table

URL = "jdbc:derby:memory:docshift_sales;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_read_matches_parquet(spark, sf0001):
    payments = read_table(spark, sf0001, "payments")
    payments.write.format("jdbc").option("url", URL).option("dbtable", "payments_src") \
        .option("driver", DRIVER["driver"]).mode("overwrite").save()
    bounds = payments.agg({"customerNumber": "min"}).first()[0], payments.agg({"customerNumber": "max"}).first()[0]
    back = read_jdbc_table(spark, URL, "payments_src", "payments", properties=DRIVER,
                           partition_column="customerNumber", lower_bound=bounds[0],
                           upper_bound=bounds[1], num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in payments.schema]
    assert back.exceptAll(payments).count() == 0 and payments.exceptAll(back).count() == 0
