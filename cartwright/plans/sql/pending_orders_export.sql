-- Orders whose status is exactly PENDING_PAYMENT.
SELECT * FROM shop_orders WHERE order_status = 'PENDING_PAYMENT'
