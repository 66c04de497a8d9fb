"""Pairs of (job, DuckDB statement) compared on the sf0.01 tables."""

from functools import partial

from basketry.plans import catalog, items, library, pair_job, store, streams, tree_job

CASES = {
    "basket_sizes": (store.basket_sizes, store.BASKET_SIZES_SQL),
    "explode_basket_items": (store.explode_basket_items, store.EXPLODE_BASKET_ITEMS_SQL),
    "basket_count": (store.basket_count, store.BASKET_COUNT_SQL),
    "basket_size_histogram": (store.basket_size_histogram, store.BASKET_SIZE_HISTOGRAM_SQL),
    "load_sales_baskets": (store.load_sales_baskets, store.LOAD_SALES_BASKETS_SQL),
    "load_sales_basket_lists": (store.load_sales_basket_lists, store.LOAD_SALES_BASKET_LISTS_SQL),
    "read_sales_lines": (store.read_sales_lines, store.READ_SALES_LINES_SQL),
    "transaction_ids": (store.transaction_ids, store.TRANSACTION_IDS_SQL),
    "upsert_late_lines": (store.upsert_late_lines, store.UPSERT_LATE_LINES_SQL),
    "basket_store_compaction": (store.basket_store_compaction, store.BASKET_STORE_COMPACTION_SQL),
    "find_transactions": (store.find_transactions, store.FIND_TRANSACTIONS_SQL),
    "read_basket_store": (store.read_basket_store, store.READ_BASKET_STORE_SQL),
    "drop_short_baskets": (store.drop_short_baskets, store.DROP_SHORT_BASKETS_SQL),
    "distinct_baskets": (store.distinct_baskets, store.DISTINCT_BASKETS_SQL),
    "distinct_basket_item_counts": (store.distinct_basket_item_counts, store.DISTINCT_BASKET_ITEM_COUNTS_SQL),
    "sample_baskets": (store.sample_baskets, store.SAMPLE_BASKETS_SQL),
    "with_constant_column": (store.with_constant_column, store.WITH_CONSTANT_COLUMN_SQL),
    "encode_messages": (store.encode_messages, store.ENCODE_MESSAGES_SQL),
    "decode_messages": (store.decode_messages, store.DECODE_MESSAGES_SQL),
    "publish_basket_messages": (store.publish_basket_messages, store.PUBLISH_BASKET_MESSAGES_SQL),
    "item_counts": (items.item_counts, items.ITEM_COUNTS_SQL),
    "item_support": (items.item_support, items.ITEM_SUPPORT_SQL),
    "frequent_items_by_support": (items.frequent_items_by_support, items.FREQUENT_ITEMS_BY_SUPPORT_SQL),
    "frequent_items_by_count": (items.frequent_items_by_count, items.FREQUENT_ITEMS_BY_COUNT_SQL),
    "frequent_item_summary": (items.frequent_item_summary, items.FREQUENT_ITEM_SUMMARY_SQL),
    "rank_items": (items.rank_items, items.RANK_ITEMS_SQL),
    "top_items": (items.top_items, items.TOP_ITEMS_SQL),
    "item_freq_labels": (items.item_freq_labels, items.ITEM_FREQ_LABELS_SQL),
    "keep_frequent_items": (items.keep_frequent_items, items.KEEP_FREQUENT_ITEMS_SQL),
    "order_baskets": (items.order_baskets, items.ORDER_BASKETS_SQL),
    "incremental_item_counts": (items.incremental_item_counts, items.INCREMENTAL_ITEM_COUNTS_SQL),
    "find_products": (catalog.find_products, catalog.FIND_PRODUCTS_SQL),
    "product_catalog_clean": (catalog.product_catalog_clean, catalog.PRODUCT_CATALOG_CLEAN_SQL),
    "product_name_conflicts": (catalog.product_name_conflicts, catalog.PRODUCT_NAME_CONFLICTS_SQL),
    "unknown_product_lines": (catalog.unknown_product_lines, catalog.UNKNOWN_PRODUCT_LINES_SQL),
    "top_items_per_brand": (catalog.top_items_per_brand, catalog.TOP_ITEMS_PER_BRAND_SQL),
    "sales_item_counts": (catalog.sales_item_counts, catalog.SALES_ITEM_COUNTS_SQL),
    "repeated_item_lines": (catalog.repeated_item_lines, catalog.REPEATED_ITEM_LINES_SQL),
    "named_rules_report": (catalog.named_rules_report, catalog.NAMED_RULES_REPORT_SQL),
    "frequent_itemsets_levelwise": (partial(library.frequent_itemsets_levelwise, min_support=0.005), library.FREQUENT_ITEMSETS_LEVELWISE_SQL),
    "recommend_from_stored_rules": (library.recommend_from_stored_rules, library.RECOMMEND_FROM_STORED_RULES_SQL),
    "rule_store_dedup": (library.rule_store_dedup, library.RULE_STORE_DEDUP_SQL),
    "shared_brand_rules_top100": (library.shared_brand_rules_top100, library.SHARED_BRAND_RULES_TOP100_SQL),
    "basket_prefixes": (pair_job.basket_prefixes, pair_job.BASKET_PREFIXES_SQL),
    "pair_counts": (pair_job.pair_counts, pair_job.PAIR_COUNTS_SQL),
    "pair_rules_job": (pair_job.pair_rules_job, pair_job.PAIR_RULES_JOB_SQL),
    "pair_rules_standard": (pair_job.pair_rules_standard, pair_job.PAIR_RULES_STANDARD_SQL),
    "pair_lift_table": (pair_job.pair_lift_table, pair_job.PAIR_LIFT_TABLE_SQL),
    "prefix_tree": (tree_job.prefix_tree, tree_job.PREFIX_TREE_SQL),
    "merge_prefix_trees": (tree_job.merge_prefix_trees, tree_job.MERGE_PREFIX_TREES_SQL),
    "conditional_pattern_base": (tree_job.conditional_pattern_base, tree_job.CONDITIONAL_PATTERN_BASE_SQL),
    "expand_patterns": (tree_job.expand_patterns, tree_job.EXPAND_PATTERNS_SQL),
    "mine_itemsets_from_tree": (tree_job.mine_itemsets_from_tree, tree_job.MINE_ITEMSETS_FROM_TREE_SQL),
    "stream_batch_counts": (streams.stream_batch_counts, streams.STREAM_BATCH_COUNTS_SQL),
    "stream_item_window_counts": (streams.stream_item_window_counts, streams.STREAM_ITEM_WINDOW_COUNTS_SQL),
    "stream_top_five": (streams.stream_top_five, streams.STREAM_TOP_FIVE_SQL),
    "read_basket_stream": (streams.read_basket_stream, streams.READ_BASKET_STREAM_SQL),
    "stream_bad_messages": (streams.stream_bad_messages, streams.STREAM_BAD_MESSAGES_SQL),
    "stream_recommendations": (streams.stream_recommendations, streams.STREAM_RECOMMENDATIONS_SQL),
    "stream_upsert_late_lines": (streams.stream_upsert_late_lines, streams.STREAM_UPSERT_LATE_LINES_SQL),
    "stream_window_pair_counts": (streams.stream_window_pair_counts, streams.STREAM_WINDOW_PAIR_COUNTS_SQL),
    "stream_late_rows": (streams.stream_late_rows, streams.STREAM_LATE_ROWS_SQL),
    "stream_dedup_item_counts": (streams.stream_dedup_item_counts, streams.STREAM_DEDUP_ITEM_COUNTS_SQL),
}
