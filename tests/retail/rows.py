"""Factories for synthetic retail rows."""

from tests.support import parse_utc_timestamp


def order(
    order_id,
    purchased_at="2024-01-10",
    status="delivered",
    customer_id=None,
    **timestamps
):
    return {
        "order_id": order_id,
        "customer_id": customer_id or order_id,
        "order_status": status,
        "order_purchase_timestamp": purchased_at and parse_utc_timestamp(purchased_at),
        "order_estimated_delivery_date": timestamps.get("promised")
        and parse_utc_timestamp(timestamps["promised"]),
        "order_delivered_customer_date": timestamps.get("received")
        and parse_utc_timestamp(timestamps["received"]),
    }


def make_item(order_id, price, freight=0.0, product=None, seller=None):
    return {
        "order_id": order_id,
        "price": price,
        "freight_value": freight,
        "product_id": product,
        "seller_id": seller,
    }


def make_payment(order_id, payment_type, value, installments=1):
    return {
        "order_id": order_id,
        "payment_type": payment_type,
        "payment_value": value,
        "payment_installments": installments,
    }


def make_customer(customer_id, unique_id=None, state="AA", zip_code=100):
    return {
        "customer_id": customer_id,
        "customer_unique_id": unique_id or customer_id,
        "customer_state": state,
        "customer_zip_code_prefix": zip_code,
    }


def make_product(product_id, category):
    return {"product_id": product_id, "product_category_name": category}


def make_geolocation(zip_text, state, lat, lng="0"):
    return {
        "geolocation_zip_code_prefix": zip_text,
        "geolocation_state": state,
        "geolocation_lat": lat,
        "geolocation_lng": lng,
    }
