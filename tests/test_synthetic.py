"""The sample-data generator: repeatable, dirty in the intended ways, and clean back to n orders."""

import datetime

from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.plans import cleaning, synthetic
from salesmart.sources.raw import read_raw_csv, write_raw_csv


def test_generator_is_repeatable_and_cleans_back(spark, small_folder, scratch_dir):
    _, customers, products = catalog.star(spark, small_folder)
    gen = synthetic.generate_sales(spark, 500, customers, products, seed=5, end_date=datetime.date(2025, 6, 30))
    again = synthetic.generate_sales(spark, 500, customers.repartition(7), products.repartition(3), seed=5,
                                     end_date=datetime.date(2025, 6, 30))
    assert sorted(map(tuple, gen.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert gen.count() == 515
    assert gen.select("order_id").distinct().count() == 500
    dates = gen.agg(F.min("order_date"), F.max("order_date")).first()
    assert dates[0] >= "2024-06-30" and dates[1] <= "2025-06-30"
    assert gen.filter(F.col("quantity") == "").count() > 0
    write_raw_csv(gen, scratch_dir + "/gen")
    clean = cleaning.clean_orders(read_raw_csv(spark, scratch_dir + "/gen"))
    assert clean.count() == 500
